"""Column -> Column functions built only from Spark's own expressions."""

from newsrank.functions.text import (
    literal_count,
    normalize_company_name,
    regex_count,
    term_alternation,
    url_source,
)
from newsrank.functions.dates import parse_compact_date
