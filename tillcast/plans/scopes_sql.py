"""DuckDB SQL FROM clauses for the sales line scopes."""

JOIN_STORE = "JOIN dimstore ON dimstore.id = idstore"
JOIN_PRODUCT = "JOIN dimproduct ON dimproduct.id = idproduct"
JOIN_DATE = "JOIN dimdate ON dimdate.id = idcalendar"
IS_COSTED = "NOT ispricemissing AND NOT iscostmissing"

DATED_LINES = f"factsales {JOIN_DATE} AND fulldate IS NOT NULL"
CATEGORISED_LINES = f"{DATED_LINES} {JOIN_PRODUCT}"
PRICED_LINES = f"{CATEGORISED_LINES} AND NOT ispricemissing"
COSTED_STORE_LINES = (
    f"factsales {JOIN_STORE} {JOIN_DATE} {JOIN_PRODUCT} AND {IS_COSTED}"
)
