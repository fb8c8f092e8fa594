"""Declared schemas of the eight raw credit tables.

The column names and types are those of the raw files the jobs read.  A file
may carry extra columns; they are kept.  A declared column that is missing or
has another type is an error at load time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_APPLICATION_COMMON = """
SK_ID_CURR bigint,
NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string,
CNT_CHILDREN int, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double,
AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string,
NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string,
REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, DAYS_EMPLOYED int,
DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, FLAG_MOBIL int,
FLAG_EMAIL int, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int,
WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string,
EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double,
FONDKAPREMONT_MODE string, HOUSETYPE_MODE string, TOTALAREA_MODE double,
DAYS_LAST_PHONE_CHANGE double, AMT_REQ_CREDIT_BUREAU_YEAR double, FLAG_DOCUMENT_3 int
"""

SCHEMA_DDL = {
    "application_train": "TARGET int, " + _APPLICATION_COMMON,
    "application_test": _APPLICATION_COMMON,
    "bureau": """
        SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string,
        DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double,
        DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int,
        AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double,
        AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int,
        AMT_ANNUITY double""",
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string",
    "previous_application": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double,
        AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double,
        AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string,
        HOUR_APPR_PROCESS_START int, FLAG_LAST_APPL_PER_CONTRACT string,
        RATE_DOWN_PAYMENT double, NAME_CASH_LOAN_PURPOSE string,
        NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string,
        CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string,
        NAME_PORTFOLIO string, CHANNEL_TYPE string, SELLERPLACE_AREA bigint,
        NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, NAME_YIELD_GROUP string,
        PRODUCT_COMBINATION string, DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double,
        DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, DAYS_TERMINATION double,
        NFLAG_INSURED_ON_APPROVAL double""",
    "pos_cash_balance": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double,
        CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int,
        SK_DPD_DEF int""",
    "installments_payments": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double,
        NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double,
        AMT_INSTALMENT double, AMT_PAYMENT double""",
    "credit_card_balance": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double,
        AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double,
        AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double,
        AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double,
        AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double,
        AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double,
        CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT double,
        CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double,
        CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD int,
        SK_DPD_DEF int""",
}

# Key columns of each table; a row with a null key cannot be joined and is
# quarantined at load.
KEY_COLUMNS = {
    "application_train": ["SK_ID_CURR"],
    "application_test": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV", "SK_ID_CURR"],
    "pos_cash_balance": ["SK_ID_PREV", "SK_ID_CURR"],
    "installments_payments": ["SK_ID_PREV", "SK_ID_CURR"],
    "credit_card_balance": ["SK_ID_PREV", "SK_ID_CURR"],
}

RAW_TABLES = list(SCHEMA_DDL)
#: Further feeds, which the feature jobs do not read.
FEED_DDL = {
    "credit_register": "CREDIT_ID bigint, SK_ID_CURR bigint, DAYS_CREDIT int",
    "instalment_schedule": """
        INSTALMENT_ID bigint, SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER int,
        DAYS_INSTALMENT int, DUE_CENTS bigint""",
    "payment_receipts": "PAYMENT_ID bigint, INSTALMENT_ID bigint, DAYS_ENTRY_PAYMENT int, PAID_CENTS bigint",
}
HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments", "credit_card_balance"]


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType()}


def _parse(ddl: str) -> T.StructType:
    fields = []
    for item in " ".join(ddl.split()).split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLE_SCHEMAS = {name: _parse(ddl) for name, ddl in (SCHEMA_DDL | FEED_DDL).items()}
