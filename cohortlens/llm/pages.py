"""Host and path of page addresses, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _url(url: str | Column) -> Column:
    return F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty without one."""
    host = F.regexp_extract(_url(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_url(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
