"""The feature jobs start from every derived feature of their table."""

from credence.plans import bureau


def _names(long) -> set[str]:
    return {row["feature"] for row in long.select("feature").distinct().collect()}


def test_credit_features_hold_every_derived_column(spark, sf0001):
    credits = bureau.bureau_credit_derived_features(spark, sf0001)
    assert {"CREDIT_TO_ANNUITY_RATIO", "BUREAU_CREDIT_FACT_DIFF", "BUREAU_CREDIT_ENDDATE_DIFF"} <= set(credits.columns)
