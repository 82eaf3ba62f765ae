"""IPv4 column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four runs of decimal digits joined by dots, nothing before or after.
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def ip_to_num(ip: Column | str) -> Column:
    """Dotted IPv4 text to its 32-bit number; NULL unless four decimal octets of 0-255.

    Spark has no built-in for this; the octets are cast with ``try_cast`` so an
    over-long run of digits yields NULL instead of failing the task.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = F.lit(True)
    for o in octets:
        in_range = in_range & o.between(0, 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, value).cast("bigint")
