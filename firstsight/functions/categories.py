"""Keyword-based classification of log messages by source."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "other"

# Categories in order of precedence, each with keywords that must all occur in the message.
CATEGORY_KEYWORDS = (
    ("vpc_flow", ["aws_cloudwatch_vpcflow"]),
    ("unauthorized", ["unauthorized", "exception"]),
    ("mimecast", ["mimecast"]),
    ("timestamp_parse", ["unable to get timestamp"]),
    ("dns", ["questionname"]),
    ("dns", ["ms_dns"]),
    ("mssql", ["mssql"]),
    ("ms_auth", ["ms_azure_ad"]),
    ("ms_auth", ["microsoft-windows-security"]),
    ("ms_auth", ["aadsts"]),
    ("api_error", ["cloudint.api", "generic error"]),
    ("o365", ["cloudint.o365"]),
    ("o365", ["cloudint.ms_graph"]),
    ("o365", ["cloudint.duo"]),
    ("generic", ["helix"]),
)


def categorize_message(message: Column | str) -> Column:
    """Return the first category whose keywords all occur in the message, ignoring case."""

    def find_first_match(lowercased: Column) -> Column:
        cases = [
            F.when(reduce(operator.and_, map(lowercased.contains, keywords)), category)
            for category, keywords in CATEGORY_KEYWORDS
        ]
        return F.coalesce(*cases, F.lit(OTHER))

    # Bind the message as a lambda argument so it is lowercased once instead of once per keyword.
    return F.transform(F.array(F.lower(message)), find_first_match)[0]
