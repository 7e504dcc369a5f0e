"""Personal data: fixed patterns against plain searches, and what the model adds.

All addresses, numbers and names here are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from hrstar.llm.personal_data import (
    SpanModel,
    candidates,
    certain_spans,
    examples,
    find_personal_data,
    fit_span_model,
    measured,
    span_features,
)

SCHEMA = "doc_id long, text string, spans string, kind int"


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m)]


def test_fixed_patterns():
    draw = random.Random(6)
    for letters, size in (("ab@.-1", 30), ("0125. ", 40), ("4 -0", 60), ("+1 (2).-3x", 40), ("a@b.c1+ 2é", 80)):
        for _ in range(4000):
            text = "".join(draw.choices(letters, k=draw.randrange(size)))
            assert certain_spans(text) == plain_spans(text), text
    for text in ("4111 1111 1111 1111", "٣@a.b", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "0001.2.3.0255", "4111-1111-1111-1111-11"):
        assert certain_spans(text) == plain_spans(text)


def test_very_long_runs_take_linear_time():
    for part in ("a", "1", "a@", "1.", "1 ", "+1", "a.", "(1", "@"):
        certain_spans(part * 100_000)
        SpanModel([(1.0, 0.0)], (0.9,) * 4).more_spans(part * 100_000, [])


def test_many_spans_in_one_text():
    text = "call +40 721 555 010 or 0721 555 011, " * 20_000
    base = certain_spans(text)
    more = SpanModel([(1.0, 2.0)], (0.5,) * 4).more_spans(text, base)
    assert len(base) == len(more) == 20_000
    places = sorted((start, end) for _, start, end in base + more)
    assert all(a[1] <= b[0] for a, b in zip(places, places[1:]))


def test_model_only_adds(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    model = fit_span_model(docs)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "é🙂 mail jo.doe@example.org or +40 721 555 010")], docs.schema)
    for row in find_personal_data(docs.union(odd), model).join(docs.union(odd), "doc_id").collect():
        kinds = ("email", "ip", "card", "phone")
        certain = [(kinds.index(s.kind), s.start, s.end) for s in row.spans if s.certain]
        assert certain == plain_spans(row.text or "")
        places = [(kinds.index(s.kind), s.start, s.end) for s in row.spans]
        assert places == sorted(places)


def test_every_number_of_a_list_is_a_candidate():
    numbers = [f"0721 555 {n:03}" for n in range(1000)]
    for between in (" / ", " ", " - ", "/"):
        text = between.join(numbers)
        phones = {text[start:end] for kind, start, end in candidates(text) if kind == 3}
        assert phones >= set(numbers)
    text = "from 192.168.1.1:8080 to 4111.1111.1111.1111 2027"
    found = {(kind, text[start:end]) for kind, start, end in candidates(text)}
    assert found >= {(1, "192.168.1.1"), (2, "4111.1111.1111.1111")}


def test_fitted_model_finds_disguised_spans(spark):
    draw = random.Random(4)
    rows, hidden = [], {}
    for i in range(600):
        number = f"{draw.randrange(700, 800)} {draw.randrange(1000):03} {draw.randrange(1000):03}"
        name = "".join(draw.choices("abcdefghij", k=6))
        told, plain = [
            (f"+40 {number}", None), (f"{name}@example.com", None), (f"0{number}", True), (f"{name} (at) example (dot) com", True),
            (f"{draw.randrange(10, 29)}.{draw.randrange(10, 13)}.20{draw.randrange(10, 30)}", False), (f"${draw.randrange(10**4, 10**6)}.50", False),
        ][i % 6]
        rows.append((i, f"the hall was open and {told} stood on the door", "x", 1))
        if plain is not None:
            hidden[i] = told if plain else ""
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.spans for r in find_personal_data(docs, fit_span_model(docs)).collect()}
    for wanted in (True, False):
        right = [[rows[i][1][s.start : s.end] for s in found[i]] == [told] * wanted for i, told in hidden.items() if bool(told) == wanted]
        assert sum(right) >= 0.95 * len(right)


def test_nine_in_ten_planted_spans_are_found(spark):
    """Spans of all kinds, half of them in forms that the fixed patterns miss; all made up."""
    draw = random.Random(8)

    def digits(n):
        return "".join(draw.choices("0123456789", k=n))

    def card():
        body = "4" + digits(14)
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(body))
        return body + str(-total % 10)

    def planted(kind, plain):
        if kind == 0:
            name, host = ("".join(draw.choices("abcdefghij", k=7)) for _ in range(2))
            return f"{name}@{host}.org" if plain else f"{name} [at] {host} [dot] org"
        if kind == 1:
            return (".", " . ")[not plain].join(str(draw.randrange(1, 255)) for _ in range(4))
        if kind == 2:
            number = card()
            return (" ", ".")[not plain].join(number[at : at + 4] for at in range(0, 16, 4))
        return f"+40 7{digits(2)} {digits(3)} {digits(3)}" if plain else f"07{digits(2)} {digits(3)} {digits(3)}"

    cues = ("write to", "seen from host", "paid by card", "call")
    rows, hidden = [], {}
    for i in range(1200):
        kind, plain = i % 4, i % 8 < 4
        span = planted(kind, plain)
        rows.append((i, f"On that day we had to {cues[kind]} {span} before the evening came", "x", 1))
        hidden[i] = (kind, span)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: {rows[r.doc_id][1][s.start : s.end] for s in r.spans} for r in find_personal_data(docs, fit_span_model(docs)).collect()}
    recall = [sum(span in found[i] for i, (k, span) in hidden.items() if k == kind) / 300 for kind in range(4)]
    assert min(recall) >= 0.9, recall


def test_every_text_teaches_the_model(spark):
    """Of many texts, just one has a number, made up for the test."""
    told = F.when(F.col("doc_id") == 59_999, "call +40 721 555 010 now").otherwise("no number").alias("text")
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").select("doc_id", told)
    assert fit_span_model(docs).trees


def test_parts_measured_together_are_as_if_alone():
    text = "from host 10.1.2.3 or jo@example.org, call +40 721 555 010 today"
    made = list(examples(text))
    alone = [(float(right), *span_features(part, np.array([span]))[0]) for part, spans, labels, _ in made for span, right in zip(spans, labels)]
    together = [(label, *x) for batch in measured(made) for label, _, _, x, n in zip(*(c.to_pylist() for c in batch.columns)) for _ in range(n)]
    assert sorted(together) == sorted(alone)


def test_no_examples(spark):
    docs = spark.createDataFrame([(1, "no numbers here", "x", 1)], SCHEMA)
    model = fit_span_model(docs)
    assert find_personal_data(docs, model).first().spans == []
    assert find_personal_data(docs.limit(0), fit_span_model(docs.limit(0))).count() == 0
