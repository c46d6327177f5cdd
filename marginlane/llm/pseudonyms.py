"""Replace personal numbers, dates and mail names by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format among themselves: a
card number becomes another valid card number, a date another date. Equal values
get equal pseudonyms in every document, however they are spaced, and only the
holder of the key can reverse them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import set_aside
from marginlane.llm.line_quality import let
from marginlane.operators.common import attach_one_row

# Values with their surroundings: no digit, and for dotted numbers no dot, may adjoin.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9/-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
PHONE = r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
OTHERS = "|".join((MAIL, DATE, ADDRESS, PHONE, SOCIAL))
# All numbers in a row, up to the next value of another kind: a security code or date may stand beside the card.
CARDS = rf"(?<![0-9])[0-9](?:(?:[ -](?!{OTHERS}))?[0-9]){{12,}}+"
VALUE = f"{OTHERS}|{CARDS}"

ROUNDS = 8  # an even number


def under(key: Column, name: str) -> Column:
    """A key of its own for each use."""
    return F.concat(key, F.lit(f"/{name}"))


def draws(key: Column, turn: int, other: Column) -> Column:
    """Hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(under(key, f"{turn}/"), other.cast("string")), 256)


def permuted(left: Column, right: Column, key: Column, add: Callable[[Column, Column, int], Column]) -> Column:
    """Both halves, as struct ``l``, ``r``, after all rounds.

    Each round shifts one half by digits drawn from the other: ``add(half,
    digits, side)`` must be an addition within the format of that half.
    """

    def round_of(turn: int) -> Callable[[Column], Column]:
        if turn % 2:
            return lambda p: F.named_struct(F.lit("l"), p["l"], F.lit("r"), add(p["r"], draws(key, turn, p["l"]), 1))
        return lambda p: F.named_struct(F.lit("l"), add(p["l"], draws(key, turn, p["r"]), 0), F.lit("r"), p["r"])

    pair = F.named_struct(F.lit("l"), left, F.lit("r"), right)
    for turn in range(ROUNDS):
        pair = let(pair, round_of(turn))
    return pair


def at(text: Column, place: Column) -> Column:
    return F.substr(text, place, F.lit(1))


def each_character(text: Column, change: Callable[[Column, Column], Column]) -> Column:
    """``change(character, place)`` of all characters, places from 1."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(places, lambda i: change(at(text, i), i)), ""))


def shifted(half: Column, digits: Column, side: int) -> Column:
    """Digits, small and capital letters move among themselves, other characters stay."""

    def move(c: Column, by: Column) -> Column:
        among = lambda first, n: F.char((F.ascii(c) - ord(first) + by) % n + ord(first))
        return F.when(c.rlike("[0-9]"), among("0", 10)).when(c.rlike("[a-z]"), among("a", 26)).when(c.rlike("[A-Z]"), among("A", 26)).otherwise(c)

    by = lambda d, i: F.conv(F.substr(d, (i - 1) % 20 * 3 + 1, F.lit(3)), 16, 10).cast("int")
    return let(digits, lambda d: each_character(half, lambda c, i: move(c, by(d, i))))


def permuted_text(text: Column, key: Column) -> Column:
    middle = F.floor(F.length(text) / 2).cast("int")
    return let(permuted(F.substr(text, F.lit(1), middle), F.substr(text, middle + 1), key, shifted), lambda p: F.concat(p["l"], p["r"]))


def permuted_number(value: Column, sizes: tuple[Column | int, Column | int], key: Column) -> Column:
    """A number below the product of both sizes, permuted among those numbers."""
    a, b = (F.lit(n) if isinstance(n, int) else n for n in sizes)
    add = lambda half, digits, side: (half + F.conv(F.substring(digits, 1, 12), 16, 10).cast("bigint")) % (b if side else a)
    return let(permuted(F.floor(value / b), value % b, key, add), lambda p: p["l"] * b + p["r"])


def permuted_date(day: Column, key: Column) -> Column:
    """Days from 1930 to 2029 change among themselves; others change within their year."""
    century, year = F.lit("1930-01-01").cast("date"), F.trunc(day, "year")
    leap = F.dayofyear(F.date_add(F.add_months(year, 12), -1)) == 366
    sizes = F.when(leap, 6).otherwise(5), F.when(leap, 61).otherwise(73)
    return F.when(
        F.year(day).between(1930, 2029), F.date_add(century, permuted_number(F.datediff(day, century), (75, 487), under(key, "day")).cast("int"))
    ).otherwise(F.date_add(year, permuted_number(F.datediff(day, year), sizes, under(key, "day of year")).cast("int")))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = at(digits, n - i).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def permuted_card(digits: Column, key: Column) -> Column:
    """Another number of this length with a right check digit; null if this one's is wrong."""
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    checked = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, checked)


def put_digits(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in turn, its spacing kept."""
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
    return let(digits, lambda d: each_character(value, lambda c, i: F.when(c.rlike("[0-9]"), at(d, before(i))).otherwise(c)))


def replaced_cards(value: Column, key: Column) -> Column:
    """Numbers in a row with their cards replaced, and how many there were.

    A card is the longest run of whole numbers, from the left, that has 13 to 19
    digits and a right check digit.
    """
    only_digits = lambda text: F.regexp_replace(text, "[^0-9]", "")
    start = F.named_struct(F.lit("text"), F.lit(""), F.lit("n"), F.lit(0), F.lit("next"), F.lit(1))

    def scan(numbers: Column) -> Column:
        run = lambda i, n: F.array_join(F.slice(numbers, i, n), "")
        is_card = lambda digits: F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)
        longest = lambda i: F.get(F.filter(F.sequence(F.lit(19), F.lit(1)), lambda n: let(only_digits(run(i, n)), is_card)), F.lit(0))
        changed = lambda card: put_digits(card, permuted_card(only_digits(card), under(key, "card")))
        state = lambda text, n, after: F.named_struct(F.lit("text"), text, F.lit("n"), n, F.lit("next"), after)

        def step(done: Column, i: Column) -> Column:
            found = lambda n: F.when(n.isNull(), state(F.concat(done["text"], run(i, F.lit(1))), done["n"], i + 1)).otherwise(
                state(F.concat(done["text"], let(run(i, n), changed)), done["n"] + 1, i + n)
            )
            return F.when(i < done["next"], done).otherwise(let(longest(i), found))

        return F.aggregate(F.sequence(F.lit(1), F.size(numbers)), start, step, lambda done: F.struct(done["text"].alias("text"), done["n"].alias("n")))

    return let(F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0)), scan)


def pseudonym(value: Column, key: Column) -> Column:
    """One found value with its pseudonym, ``text``, and how many were replaced in it, ``n``: 0 if it isn't valid."""
    day = lambda form: F.date_format(permuted_date(F.try_to_date(value, form), key), form)
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    address = F.when(F.array_max(parts) <= 255, F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, p: n * 256 + p))
    changed = let(permuted_number(address, (1 << 16, 1 << 16), under(key, "address")), lambda n: F.concat_ws(".", *(F.floor(n / (1 << s)) % 256 for s in (24, 16, 8, 0))))
    digits = F.regexp_replace(value, "[^0-9]", "")
    other = (
        F.when(value.contains("@"), F.concat(permuted_text(F.substring_index(value, "@", 1), under(key, "mail")), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^(?:{DATE})$"), F.coalesce(*map(day, ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"))))
        .when(value.rlike(f"^(?:{ADDRESS})$"), F.when(address.isNotNull(), changed))
        .when(value.rlike(f"^(?:{PHONE}|{SOCIAL})$"), put_digits(value, permuted_text(digits, under(key, "number"))))
    )
    one = let(other, lambda new: F.struct(F.coalesce(new, value).alias("text"), new.isNotNull().cast("int").alias("n")))
    return F.when(value.rlike(f"^(?:{CARDS})$"), replaced_cards(value, key)).otherwise(one)


def replace_private_values(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts, and ``n_replaced`` per document.

    The secret travels as a row of data, so that neither plans nor logs show it.

    Mail addresses keep their domain, and values that fail their check (a wrong
    check digit, the 31st of June, a number part above 255) stay as they are.
    Null texts stay null and have 0 replaced. An input column ``n_replaced`` is
    renamed ``_input_<n>_n_replaced``.
    """
    docs, _ = set_aside(docs, ["n_replaced", "_new", "_secret", "_one"])
    docs = attach_one_row(docs, docs.sparkSession.createDataFrame([(secret,)], "_secret string"))
    text, key = F.col(text_col), F.col("_secret")

    def replaced(values: Column) -> Column:
        new = F.transform(values, lambda v: pseudonym(v, key))
        whole = lambda n: F.array_join(F.flatten(F.zip_with(F.split(text, VALUE), n, lambda gap, v: F.array(gap, F.coalesce(v["text"], F.lit(""))))), "")
        return let(new, lambda n: F.named_struct(F.lit("text"), whole(n), F.lit("n"), F.aggregate(n, F.lit(0), lambda total, v: total + v["n"])))

    found = F.when(text.rlike("[0-9]|@"), F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)))
    out = docs.withColumn("_new", let(found, lambda v: F.when(F.size(v) > 0, replaced(v))))
    return (
        out.withColumn(text_col, F.coalesce("_new.text", text))
        .withColumn("n_replaced", F.coalesce("_new.n", F.lit(0)).cast("bigint"))
        .drop("_new", "_secret")
    )
