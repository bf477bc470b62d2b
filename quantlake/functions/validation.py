"""Format rules for auction records.

A term is some text followed by ``-Week``, ``-Day`` or ``-Year``. Only the
start of the text is anchored, so ``9-Year 10-Month`` passes while ``6-Month``,
``13-week`` and the empty string fail. A CUSIP is exactly nine ASCII letters
or digits; the check digit is not verified. A missing value passes both rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term rule: at least one character, then a hyphen and Week, Day or Year.
TERM_PATTERN = r"^.+-(Week|Day|Year)"
# CUSIP rule: nine letters or digits and nothing else.
CUSIP_PATTERN = r"^[A-Za-z0-9]{9}$"


def term_ok(term: Column) -> Column:
    return term.isNull() | term.rlike(TERM_PATTERN)


def cusip_ok(cusip: Column) -> Column:
    return cusip.isNull() | (cusip.rlike(CUSIP_PATTERN) & (F.length(cusip) == 9))
