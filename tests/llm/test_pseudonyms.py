"""Pseudonyms of values made up for the tests; none belongs to a person."""

import re
from datetime import date

from pyspark.sql import functions as F

from marginlane.llm.pseudonyms import permuted_card, permuted_date, permuted_number, permuted_text, replace_private_values


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_values_are_permuted_within_their_format(spark):
    n = spark.range(1000).select(F.format_string("%03d", "id").alias("v"), "id")
    got = n.select(permuted_text(F.col("v"), F.lit("k")).alias("t"), permuted_number(F.col("id"), (40, 25), F.lit("k")).alias("n")).collect()
    assert {x.t for x in got} == {f"{i:03d}" for i in range(1000)} and {x.n for x in got} == set(range(1000))
    days = spark.range(36525).select(F.date_add(F.lit("1930-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    got = [x[0] for x in days.select(permuted_date(F.col("d"), F.lit("k"))).collect()]
    assert len(set(got)) == 36525 and min(got) == date(1930, 1, 1) and max(got) == date(2029, 12, 31)
    year = spark.range(366).select(permuted_date(F.date_add(F.lit("1904-01-01").cast("date"), F.col("id").cast("int")), F.lit("k")))
    assert {x[0].year for x in year.collect()} == {1904} and year.distinct().count() == 366
    cards = n.select(permuted_card(F.concat(F.lit("4"), "v"), F.lit("k")).alias("c")).filter("c is not null").collect()
    assert len({x.c for x in cards}) == len(cards) == 100 and all(luhn(x.c) for x in cards)


def test_texts(spark):
    card, spaced = "4111111111111111", "4111 1111-1111 1111"
    text = f"Card {card}, again {spaced}; call +1 (212) 555-0143 or 212-555-0143. Born 1985-02-28 / 28.02.1985, from 10.0.200.7. Write to jo.doe7@mail.example.com!"
    stay = "4111111111111112 1985-02-30 300.1.1.1 1.2.3.4.5 12 99 year 2020 a@b 123-45-67890 é 1234567"
    rows = [(1, text, 5), (2, f"x {card}", 5), (3, stay, 5), (4, None, 5), (5, "", 5), (6, "word " * 20_000 + card, 5), (2, f"x {card}", 5)]
    got = replace_private_values(spark.createDataFrame(rows, "doc_id int, text string, n_replaced int"), "secret").collect()
    by_id = {x.doc_id: x for x in got}
    new = by_id[1].text
    assert len(got) == 7 and [by_id[i].n_replaced for i in range(1, 7)] == [8, 1, 0, 0, 0, 1]
    assert re.sub("[0-9]", "0", re.sub("jo.doe|[a-z]{2}\\.[a-z]{3}(?=\\d@)", "", text))[:60] == re.sub("[0-9]", "0", new)[:60]
    first, second = re.search(r"Card (\d{16}), again ([\d -]{19});", new).groups()
    assert first != card and luhn(first) and second == f"{first[:4]} {first[4:8]}-{first[8:12]} {first[12:]}"
    assert by_id[2].text == f"x {first}" and by_id[6].text.endswith(first)
    phones = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4})\.", new).groups()
    assert phones[:3] == phones[3:] != ("212", "555", "0143")
    iso, dotted = re.search(r"Born (\S+) / (\S+),", new).groups()
    assert date.fromisoformat(iso).strftime("%d.%m.%Y") == dotted != "28.02.1985"
    assert all(0 <= int(p) <= 255 for p in re.search(r"from (\S+)\. Write", new)[1].split("."))
    assert re.search(r"to [a-z]{2}\.[a-z]{3}\d@mail\.example\.com!$", new) and "jo.doe7" not in new
    assert by_id[3].text == stay and by_id[4].text is None and by_id[5].text == ""
    other = replace_private_values(spark.createDataFrame(rows[:1], "doc_id int, text string, n int"), "other key").first()
    assert other.text != new


def test_cards_beside_other_numbers(spark):
    # card numbers, codes and dates are made up for the test
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 123", f"2 {card}", f"{spaced} 12/27", f"12 35 {spaced}", f"{spaced} {card} 999", f"{card} 10.0.0.7", f"{card} 2024-02-28", "7 " * 1000 + card]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(x.text, x.n_replaced) for x in replace_private_values(docs, "secret").orderBy("doc_id").collect()]
    new = got[0][0][:16]
    apart = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != card and luhn(new)
    assert [n for _, n in got] == [1, 1, 1, 1, 2, 2, 2, 1]
    assert [t for t, _ in got[:5]] == [f"{new} 123", f"2 {new}", f"{apart} 12/27", f"12 35 {apart}", f"{apart} {new} 999"]
    assert all(t.startswith(f"{new} ") and t != old for (t, _), old in zip(got[5:7], texts[5:7])) and card not in got[7][0]


def test_empty_table(spark):
    assert replace_private_values(spark.createDataFrame([], "text string"), "k").count() == 0


def test_plans_do_not_show_the_secret(spark, capsys):
    docs = spark.createDataFrame([("call 212-555-0100",)], "text string")
    changed = replace_private_values(docs, "made-up secret")
    assert changed.columns == ["text", "n_replaced"]
    for mode in ("extended", "formatted", "codegen"):
        changed.explain(mode)
    assert "made-up secret" not in capsys.readouterr().out
