"""Training-data operators: filtering, de-duplication, scoring and encoding of
text documents and web pages."""
