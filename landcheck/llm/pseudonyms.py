"""Replace personal data by pseudonyms of the same format, with built-in Spark functions only.

Numbers and dates that pass validation are permuted by a keyed Feistel network within their own format: a card number
stays a valid card number, a date a date. The permutation depends on the key and the value alone, so equal values stay
equal in all documents and different ones stay different. Mail addresses and secrets become keyed digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from landcheck.llm.columns import bound

ROUNDS = 8
#: Dates from 1900-01-01 on are permuted among each other, 272 x 270 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (272, 270)

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
SECRET = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
DATE = r"(?<!\d)(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d[./][0-3]\d[./](?:19|20)\d\d)(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d\d-\d{4}(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
SECRET_COLUMN = "key of the pseudonyms"
#: Tried in this order at each place of a text.
ALL = "|".join(f"(?:{x})" for x in (MAIL, SECRET, DATE, ADDRESS, PHONE, SOCIAL, CARD))


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """Permute the pairs (left, right) below the two sizes; returns a struct of the same two."""
    sizes = F.struct(sizes[0].cast("long").alias("left"), sizes[1].cast("long").alias("right"))

    def turn(state: Column, step: Column) -> Column:
        def shift(of: str, by: str) -> Column:
            digest = F.sha2(F.concat_ws("|", key, step, sizes["left"], sizes["right"], state[by]), 256)
            return F.pmod(state[of] + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), sizes[of])

        even = step % 2 == 0
        return F.struct(
            F.when(even, shift("left", "right")).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise(shift("right", "left")).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: Column) -> Column:
    """Permute the strings of so many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0")
    pair = permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), (power(half), power(rest)), key)
    return bound(pair, lambda x: F.concat(F.lpad(x["left"].cast("string"), half, "0"), F.lpad(x["right"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number; valid ones are divisible by 10."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _in_place_of(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order and everything else as it is."""
    seen = lambda i: F.length(F.regexp_replace(value.substr(F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), digits.substr(seen(i), F.lit(1))).otherwise(c)), "")


def _card(digits: Column, key: Column) -> Column:
    body = bound(permuted_digits(digits.substr(F.lit(1), F.length(digits) - 1), key), lambda x: F.concat(x, F.pmod(-luhn_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, body).otherwise(digits)


def _date(value: Column, key: Column) -> Column:
    mark = value.substr(3, 1)
    out = value
    for shape, pattern in ((~value.rlike("^....-"), "MM{}dd{}yyyy"), (~value.rlike("^....-"), "dd{}MM{}yyyy"), (value.rlike("^....-"), "yyyy-MM-dd")):
        for sign in "./" if "{}" in pattern else "-":
            form = pattern.replace("{}", sign)
            day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit(FIRST_DAY).cast("date"))
            pair = permuted(F.floor(day / DAY_PARTS[1]), F.pmod(day, F.lit(DAY_PARTS[1])), (F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1])), key)
            new = bound(pair, lambda x: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (x["left"] * DAY_PARTS[1] + x["right"]).cast("int")), form))
            right = shape & ((mark == sign) if sign != "-" else F.lit(True))
            out = F.when(right & day.isNotNull(), new).otherwise(out)
    return out


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = lambda p: permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], (F.lit(65536), F.lit(65536)), key)
    dotted = lambda x: F.concat_ws(".", *(F.floor(x[h] / 256).cast("string") if k == 0 else F.pmod(x[h], F.lit(256)).cast("string") for h in ("left", "right") for k in (0, 1)))
    return bound(part, lambda p: F.when(F.array_max(p) < 256, bound(pair(p), dotted)).otherwise(value))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one piece of personal data; a value that is not valid for its format stays as it is."""
    digest = lambda x, n: F.sha2(F.concat(key, F.lit("|"), F.lower(x)), 256).substr(F.lit(1), n)
    digits = F.regexp_replace(value, r"\D", "")
    local = lambda n: bound(digits, lambda d: _in_place_of(value, F.concat(d.substr(F.lit(1), F.length(d) - n), permuted_digits(d.substr(F.length(d) - n + 1, F.lit(n)), key))))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(digest(F.substring_index(value, "@", 1), F.lit(16)), F.lit("@"), digest(F.substring_index(value, "@", -1), F.lit(10)), F.lit(".example")))
        .when(whole(SECRET), digest(value, F.length(value)))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(PHONE), local(10))
        .when(whole(SOCIAL), local(9))
        .otherwise(bound(digits, lambda d: _in_place_of(value, _card(d, key))))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in `text` and add n_replaced; other columns stay as they are.

    Numbers that are not valid, such as order numbers that look like card numbers, stay as well. Null text stays null with 0
    replacements. A column named n_replaced is replaced. Rows are treated one by one, so repeated rows stay repeated and an
    empty table stays empty. The key is read as data, so that query plans and event logs don't show it.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    found = F.regexp_extract_all("text", F.lit(ALL), F.lit(0))
    gaps = F.split("text", ALL, -1)

    def replaced(pairs: Column) -> Column:
        """The text with what was found replaced, and how much of it changed."""
        parts = F.arrays_zip(gaps.alias("gap"), pairs.alias("pair"))
        text = F.array_join(F.transform(parts, lambda x: F.concat(x["gap"], F.coalesce(x["pair"]["new"], F.lit("")))), "")
        return F.struct(text.alias("text"), F.size(F.filter(pairs, lambda x: x["old"] != x["new"])).alias("n"))

    done = bound(F.transform(found, lambda x: F.struct(x.alias("old"), pseudonym(x, F.col(SECRET_COLUMN)).alias("new"))), replaced)
    personal = F.col("text").rlike("[0-9@]|[A-Fa-f]{32}")
    done = F.when(personal, done).otherwise(F.struct(F.col("text"), F.lit(0).alias("n")))
    rows = docs.drop("n_replaced").withColumn(SECRET_COLUMN, secret).withColumn("text", done).drop(SECRET_COLUMN)
    return rows.withColumns({"text": F.col("text.text"), "n_replaced": F.greatest(F.col("text.n"), F.lit(0)).cast("long")})
