"""IPv4 and IPv6 addresses as hexadecimal digits, and address ranges as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Four numbers from 0 to 255 without leading zeros.
BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{BYTE}(?:[.]{BYTE}){{3}}"


def _ipv4_digits(address: Column) -> Column:
    parts = F.transform(F.split(address, "[.]"), lambda part: F.lpad(F.hex(part.cast("bigint")), 2, "0"))
    return F.lower(F.array_join(parts, ""))


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def _joined(groups: Column) -> Column:
    return F.array_join(F.transform(groups, lambda group: F.lpad(group, 4, "0")), "")


def with_address_digits(df: DataFrame, column: str, name: str = "digits") -> DataFrame:
    """Add the digits of an address in lower-case hexadecimal: 8 for IPv4, 32 for IPv6, null for other text.

    IPv6 may be written in any valid way: in capitals, with leading zeros, with
    ``::`` for groups of zeros, with an IPv4 address at its end.
    """
    text = F.lower(column)
    tail = F.regexp_extract(text, rf":({IPV4})\z", 1)
    spelled = F.when(
        tail != "",
        F.concat(F.regexp_extract(text, r"(?s)^(.*:)[^:]*\z", 1), F.substring(_ipv4_digits(tail), 1, 4), F.lit(":"), F.substring(_ipv4_digits(tail), 5, 4)),
    ).otherwise(text)
    parts = df.withColumn("__halves", F.split(spelled, "::"))
    right = F.when(F.size("__halves") == 2, F.element_at("__halves", -1)).otherwise(F.lit(""))
    parts = parts.withColumn("__left", _groups(F.col("__halves")[0])).withColumn("__right", _groups(right))
    given, halves = F.size("__left") + F.size("__right"), F.size("__halves")
    whole = ((halves == 1) & (given == 8)) | ((halves == 2) & (given <= 7))
    sound = F.forall(F.concat("__left", "__right"), lambda group: group.rlike(r"^[0-9a-f]{1,4}\z"))
    ipv6 = F.when(whole & sound, F.concat(_joined(F.col("__left")), F.expr("repeat('0000', 8 - size(__left) - size(__right))"), _joined(F.col("__right"))))
    digits = F.when(F.col(column).rlike(rf"^{IPV4}\z"), _ipv4_digits(F.col(column))).otherwise(ipv6)
    return parts.withColumn(name, digits).drop("__halves", "__left", "__right")


def network_text(digits: Column, ipv6: Column) -> Column:
    """A range, given by the hexadecimal digits that its addresses share, as its first address, ``/`` and the number of bits.

    IPv6 addresses have small letters and no leading zeros, and ``::`` stands for
    the first of the longest runs of two or more groups of zeros.
    """
    def numbers(width: int, size: int, base: int) -> Column:
        full = F.rpad(digits, width * size, "0")
        places = F.array(*[F.substring(full, 1 + width * i, width) for i in range(size)])
        return F.transform(places, lambda part: F.lower(F.conv(part, 16, base)))

    groups = F.concat(F.lit(":"), F.array_join(numbers(4, 8, 16), ":"), F.lit(":"))
    folded = F.btrim(groups, F.lit(":"))
    for zeros in range(2, 9):
        run = ":0" * zeros + ":"
        before = F.substring_index(groups, run, 1)
        after = F.expr(f"{len(run)}") + F.length(before) + 1
        both = F.concat(F.ltrim(before, F.lit(":")), F.lit("::"), F.rtrim(groups.substr(after, F.lit(99)), F.lit(":")))
        folded = F.when(groups.contains(run), both).otherwise(folded)
    address = F.when(ipv6, folded).otherwise(F.array_join(numbers(2, 4, 10), "."))
    return F.concat(address, F.lit("/"), (F.length(digits) * 4).cast("string"))
