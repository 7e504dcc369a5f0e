"""Personal data in texts: certain patterns, and candidates that boosted trees judge."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95  # what a threshold must reach on the examples held out

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: the one before it would have taken the run.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Wide nets: runs of digit groups up to three separators apart, and addresses spelled with words or spaces.
GROUP = re.compile(r"[0-9]+")
GAP = re.compile(r"[\x20().:/-]{0,3}")
# The digits that each kind of number has: addresses in four groups, cards, phones with or without a 00 prefix.
DIGITS = ((1, 4, 12), (2, 12, 19), (3, 6, 17))
SPELLED = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}\s?(@|\(at\)|\[at\])\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[A-Za-z0-9-]{2,63}){1,4}",
    re.IGNORECASE,
)
SPELLED_DOT = re.compile(r"\s?(?:\.|\(dot\)|\[dot\])\s?[A-Za-z0-9-]{2}", re.IGNORECASE)
# Words near a span that say what it is, by kind.
CUES = re.compile(
    r"\b(?:(e-?mail|mail|contact|write)|(ip|host|server|address)|(card|visa|credit|konto|carte|tarjeta)"
    r"|(phone|tel|call|mobile|fax|telefon|teléfono))",
    re.IGNORECASE,
)
CUE_WORDS = (("mail ", "contact: "), ("ip ", "server "), ("card ", "visa: "), ("tel. ", "call ", "phone: "))
VARIANTS = 8  # rewritten forms of a certain span, and as many plain numbers in its place
AT_ONCE = 1 << 16  # candidates judged together
APART = "\0" * 64  # more than what counts as near a span


def passes_luhn(digits: str) -> bool:
    """The check sum that payment card numbers satisfy."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _at_most_255(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, looking back no further than the last one."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - LOCAL_PART.match(text[free:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns accept, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 16 <= len(m[0]) <= 37 and 16 <= len(digits := re.sub(r"[\x20-]", "", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Overlapping (kind, start, end) that could be personal data.

    Spelled addresses end after any of their dots' words.  Numbers are all
    runs of neighbouring digit groups with as many digits as their kind has,
    so a list of any length gives every number in it, in linear time.
    """
    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        for m in SPELLED.finditer(text):
            dots = [d.start() for d in SPELLED_DOT.finditer(text, m.end(1), m.end())]
            yield from ((0, m.start(), end) for end in (*dots[1:], m.end()))
    run: list[tuple[int, int]] = []  # the last groups of the chain, no more digits than a card has
    digits = 0
    for m in GROUP.finditer(text):
        start, end = m.span()
        if run and not GAP.fullmatch(text, run[-1][1], start):
            run, digits = [], 0
        run.append((start, end))
        digits += end - start
        while digits > 19:
            first, last = run.pop(0)
            digits -= last - first
        left = digits
        for at, (first, last) in enumerate(run):
            if left < 4:
                break
            sign = text[first - 1 : first]
            opened = first - (sign == "+" or sign == "(" and ")" in text[first:end])
            for kind, least, most in DIGITS:
                if least <= left <= most and (kind != 1 or len(run) - at == 4 and all(_at_most_255(text[a:b]) for a, b in run[at:])):
                    yield kind, opened, end
            left -= last - first


def covered(text: str, spans: list[tuple[int, int, int]]) -> bytearray:
    """For each code point of the text, one bit for each kind of span that covers it."""
    marks = bytearray(len(text))
    for kind, start, end in spans:
        for at in range(start, end):
            marks[at] |= 1 << kind
    return marks


def span_features(text: str, spans: np.ndarray) -> np.ndarray:
    """For each (kind, start, end), its format and what stands around it.

    Everything is a difference of running totals over the part of the text
    that the spans lie in, so overlapping spans cost no more than others.
    """
    low, high = max(0, int(spans[:, 1].min()) - 44), int(spans[:, 2].max()) + 24
    part = text[low:high]
    # Four code points of margin on either side.
    codes = np.frombuffer(f"\0\0\0\0{part}\0\0\0\0".encode("utf-32-le"), np.uint32).astype(np.int64)
    kind, start, end = spans[:, 0], spans[:, 1] - low + 4, spans[:, 2] - low + 4

    def total(marks: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(marks)])

    def within(marks: np.ndarray, a: np.ndarray = start, b: np.ndarray = end) -> np.ndarray:
        sums = total(marks)
        return sums[b] - sums[a]

    digit = (codes >= 48) & (codes <= 57)
    value = np.where(digit, codes - 48, 0)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) | (codes >= 192) & (codes < 0x2000)
    separator = np.isin(codes, [ord(c) for c in " ().:/-"])
    blank = codes == 32
    wide = np.append(blank[:-2] & separator[1:-1] & blank[2:], [False, False])  # as between the parts of a list
    edges = np.flatnonzero(np.diff(digit.astype(np.int8))) + 1
    firsts, lasts = edges[::2], edges[1::2]
    sizes = np.zeros(len(codes), np.int64)
    sizes[firsts] = lasts - firsts
    three = 100 * value[:-2] + 10 * value[1:-1] + value[2:]
    above_255 = (sizes > 3) | (sizes == 3) & (np.append(three, [0, 0]) > 255)
    # The check sum doubles every second digit, counted from the last.
    order = total(digit)
    doubled = 2 * value - 9 * (value > 4)
    even, odd = (within(np.where(order[:-1] % 2 == turn, value, doubled)) for turn in (0, 1))
    luhn = np.where(order[end] % 2 == 1, even, odd) % 10 == 0
    cues = np.zeros((len(KINDS), len(codes)), np.int64)
    for m in CUES.finditer(part):
        cues[m.lastindex - 1, m.start() + 4] = 1
    near = np.maximum(start - 40, 0), np.minimum(end + 20, len(codes))
    cue = np.choose(kind, [within(c, *near) > 0 for c in cues])
    # Separators between the span and the digits next to it, 0 if there are none close by.
    before, after = np.zeros(len(kind), np.int64), np.zeros(len(kind), np.int64)
    for gap in (3, 2, 1):
        before[digit[start - gap - 1] & (within(separator, start - gap, start) == gap)] = gap
        after[digit[end + gap] & (within(separator, end, end + gap) == gap)] = gap

    def alike(sign: np.ndarray) -> np.ndarray:
        """How often a separator beside the span occurs in it."""
        return sum((sign == c) * within(codes == c) for c in (32, 45, 46, 47))

    money = np.isin(codes, [ord(c) for c in "$€£¥%"])
    first = start + ~digit[start]
    columns = [
        kind, within(digit), *(within(sizes == n) for n in (1, 2, 3, 4)), within(sizes > 4), sizes[first], within(codes == 46),
        within(codes == 45), within(codes == 32), within(codes == 40), within(np.isin(codes, [47, 58])), within(letter),
        within(separator) - within(sizes > 0), within(wide), luhn, within(above_255), 10 * value[first] + value[first + 1], cue,
        letter[start - 1] | digit[start - 1], letter[end] | digit[end], before, after, (before > 0) * alike(codes[start - 1]),
        (after > 0) * alike(codes[end]), (after > 0) & (value[end + after] == value[first]), within(money, start - 2, start) + within(money, end, end + 2),
        within((codes == 46) & np.append(codes[1:] == 32, False) & np.append(False, letter[:-1])),
        np.isin(codes[end], [40, 91]) | np.isin(codes[end + 1], [40, 91]) | (codes[end] == 46) & letter[end + 1],
    ]
    return np.column_stack(columns).astype(float)


def _answers(node: tuple | float, features: np.ndarray) -> np.ndarray | float:
    """What a tree says for each row."""
    if not isinstance(node, tuple):
        return node
    feature, threshold, left, right = node
    return np.where(features[:, feature] <= threshold, _answers(left, features), _answers(right, features))


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) with a threshold for each kind."""

    trees: list[tuple[float, tuple | float]]
    thresholds: tuple[float, ...]

    def chances(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for weight, node in self.trees:
            total += weight * _answers(node, features)
        return 1 / (1 + np.exp(-2 * total))

    def more_spans(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The candidates clear of the spans in ``base`` that the trees accept, the likeliest and longest first."""
        if not self.trees:
            return []
        found, taken = [], None
        for some in batched(candidates(text), AT_ONCE):
            taken = covered(text, base) if taken is None else taken
            free = np.array([s for s in some if not any(taken[s[1] : s[2]])])
            if len(free):
                chances = self.chances(span_features(text, free))
                good = chances >= np.array(self.thresholds)[free[:, 0]]
                found += zip(chances[good].tolist(), (free[good, 2] - free[good, 1]).tolist(), *free[good].T.tolist())
        more = []
        for _, _, kind, start, end in sorted(found, reverse=True):
            if not any(taken[start:end]):
                more.append((kind, start, end))
                taken[start:end] = b"\xff" * (end - start)
        return more


def _tree(node) -> tuple | float:
    """A fitted tree's node as nested tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _regrouped(digits: str, sizes: tuple[int, ...], separator: str) -> str:
    """The digits in groups of these sizes, the last one taking the rest."""
    cuts = [0, *accumulate(sizes), len(digits)]
    return separator.join(digits[a:b] for a, b in pairwise(cuts) if a < b)


def disguised(kind: int, span: str, draw: random.Random) -> str:
    """A certain span as people write it to be read by people, which the fixed patterns miss."""
    if kind == 0:
        name, _, domain = span.partition("@")
        at, dot = draw.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."), (" @ ", ".")])
        return name + at + domain.replace(".", dot)
    if kind == 1:
        return span.replace(".", draw.choice([" . ", ". ", "-", " ", " - "]))
    digits = re.sub("[^0-9]", "", span)
    if kind == 2:
        return _regrouped(digits, draw.choice([(4, 4, 4), (4, 6), (4, 4, 4)]), draw.choice([".", "/", "  ", " - ", " . "]))
    if draw.random() < 0.3:
        return span[1:]  # without the +
    ending = "".join(draw.choices("0123456789", k=9)) if len(digits) < 9 else digits[-9:]
    separator = draw.choice([" ", " ", "-", ".", "/"])
    return draw.choice([
        _regrouped("0" + ending, draw.choice([(4, 3), (3, 3), (2, 2, 2, 2), (3, 7), (4, 6), (5, 5)]), separator),
        _regrouped("00" + digits, (4, 3, 3), separator),
        _regrouped(str(draw.randint(2, 9)) + ending, (3, 3), separator),
        f"({draw.randint(2, 9)}{ending[:2]}) {ending[2:5]}-{ending[5:]}{draw.randint(0, 9)}",
        f"0{ending}",
    ])


def plain_number(draw: random.Random) -> str:
    """A date, time, price, range, count or the like: a number that is nobody's."""
    n = draw.randint
    year, month, day, hour, minute = n(1900, 2099), n(1, 12), n(1, 28), n(0, 23), n(0, 59)
    c = draw.choice("./-")
    date = draw.choice([f"{day:02}{c}{month:02}{c}{year}", f"{year}{c}{month:02}{c}{day:02}", f"{day}{c}{month}{c}{year}"])
    return draw.choice([
        date, date, f"{date} {hour:02}:{minute:02}", f"{date} {hour:02}:{minute:02}:{n(0, 59):02}", f"{date} - {date}",
        f"{hour:02}:{minute:02}:{n(0, 59):02}", f"{hour:02}:{minute:02} - {n(0, 23):02}:{n(0, 59):02}", f"{year}-{year + n(1, 9)}",
        f"${n(1000, 999999)}.{n(0, 99):02}", f"{n(1, 999)}.{n(0, 999):03}.{n(0, 999):03} €", f"{n(1, 999)} {n(0, 999):03} {n(0, 999):03}",
        f"{n(100, 99999)}.{n(0, 99):02} - {n(100, 99999)}.{n(0, 99):02}", f"{n(1, 9)}{n(0, 10**n(5, 18))}", f"{n(1000, 9999)}-{n(1000, 9999)}",
        " ".join(str(year + i) for i in range(n(2, 6))), " ".join(str(n(0, 99)) for _ in range(n(4, 12))), f"{draw.getrandbits(160):x}", f"{draw.getrandbits(128):x}",
        f"{n(10, 89)}.{n(1000, 9999)} {n(10, 89)}.{n(1000, 9999)}", f"978-{n(0, 9)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 9)}",
        f"{n(2, 99)} pcs @ {n(1, 99)}.{n(10, 99)}", f"{n(1, 20)}.{n(0, 20)}.{n(0, 20)}", f"{draw.getrandbits(64):x}", f"{draw.choice('3456')}{n(10**14, 10**15 - 1)}",
    ])


def examples(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]], list[bool], bool]]:
    """Rewritten parts of the text, with their candidates, what these are examples of, and whether to hold them out.

    One certain span of each kind is rewritten in its place, several times.

    A candidate that is just a disguised span is an example of its kind.
    Counterexamples are those that take in too little or too much of one,
    are of another kind, or lie in a plain number put there instead.
    """
    draw = random.Random(zlib.crc32(text.encode()))
    spans = certain_spans(text)
    draw.shuffle(spans)
    for kind, (start, end) in {kind: place for kind, *place in spans}.items():
        before, after = text[max(0, start - 60) : start], text[end : end + 40]
        for turn in range(2 * VARIANTS):
            if turn % 2:
                parts = [plain_number(draw)]
            else:
                look = draw.getrandbits(32)  # numbers of one list are written alike
                span = text[start:end]
                listed = [span] + [span[:-1] + draw.choice("0123456789") if kind == 3 else span for _ in range(draw.choice((0, 0, 1, 2)))]
                parts = [disguised(kind, each, random.Random(look)) for each in listed]
            between = draw.choice((" / ", ", ", "; ", " - ", "/", " "))
            cue = draw.choice(("", "", "", *CUE_WORDS[kind])) if not turn % 2 else draw.choice(("", "", "", "on ", "from ", "total: "))
            middle, places = cue, set()
            for part in parts:
                middle += between if places else ""
                places.add((kind, len(before) + len(middle), len(before) + len(middle) + len(part)))
                middle += part
            first, last = len(before) + len(cue), len(before) + len(middle)
            written = before + middle + draw.choice((after, after, ", " + after.lstrip(), ". " + after.lstrip().capitalize()))
            taken = covered(written, certain_spans(written))
            spans = [s for s in candidates(written) if s[1] < last and s[2] > first and not any(taken[s[1] : s[2]])]
            if spans:
                yield written, spans, [not turn % 2 and s in places for s in spans], turn // 2 % 4 == 3


def measured(found: Iterable[tuple[str, list[tuple[int, int, int]], list[bool], bool]]) -> Iterator[pa.RecordBatch]:
    """Label, kind, whether to hold out and features of ``examples``, alike ones counted.

    Many parts are measured as one text, far enough apart not to be near each other.
    """
    def batch() -> pa.RecordBatch:
        features = span_features(APART.join(parts), np.array(spans))
        rows = np.column_stack([labels, held, np.minimum(features, 2**15 - 1)]).astype(np.int16)
        alike, counts = np.unique(rows, axis=0, return_counts=True)
        x = pa.FixedSizeListArray.from_arrays(pa.array(alike[:, 2:].ravel()), alike.shape[1] - 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(alike[:, 0].astype(float)), pa.array(alike[:, 2].astype(np.int32)), pa.array(alike[:, 1] > 0),
             x.cast(pa.list_(pa.int16())), pa.array(counts)],
            ["label", "kind", "held", "x", "n"],
        )

    parts, spans, labels, held, at = [], [], [], [], 0
    for written, some, right, hold in found:
        parts.append(written)
        spans += [(kind, at + start, at + end) for kind, start, end in some]
        labels += right
        held += [hold] * len(some)
        at += len(written) + len(APART)
        if len(spans) >= AT_ONCE:
            yield batch()
            parts, spans, labels, held, at = [], [], [], [], 0
    if spans:
        yield batch()


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Boosted trees that learn from the certain spans of all texts.

    The spans are rewritten in forms that the fixed patterns miss, and plain
    numbers such as dates and prices are put in their places, so the trees
    learn what the patterns cannot tell them; see ``examples``.  For each
    kind, the threshold is the lowest chance at which the accepted ones among
    the examples held out reach ``PRECISION``; a kind without examples gets
    none accepted.  Examples with the same features are one row with their
    number as its weight, so there are far fewer rows than examples.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch.column(0))
        return measured(example for text in texts if text for example in examples(text))

    made = docs.select(text_col).mapInArrow(learn, "label double, kind int, held boolean, x array<smallint>, n long")
    counted = made.groupBy("label", "kind", "held", "x").agg(F.sum("n").cast("double").alias("n"))
    # The trees pass over the rows some hundred times, so one task for each core is enough.
    rows = counted.coalesce(docs.sparkSession.sparkContext.defaultParallelism).persist()
    none = SpanModel([], (2.0,) * len(KINDS))
    if rows.where("NOT held").select("label").distinct().count() < 2:
        rows.unpersist()
        return none
    data = rows.select("label", "kind", "held", "n", array_to_vector(F.col("x").cast("array<double>")).alias("features"))
    fitted = GBTClassifier(maxIter=16, maxDepth=5, maxBins=32, stepSize=0.3, seed=3, weightCol="n").fit(data.where("NOT held"))
    trees = [(w, _tree(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees)]
    percent = F.floor(100 * F.element_at(vector_to_array("probability"), 2)).cast("int")
    counts = fitted.transform(data.where("held")).groupBy("kind", "label", percent.alias("percent")).agg(
        F.sum("n").alias("n")).collect()
    rows.unpersist()
    tally = np.zeros((len(KINDS), 2, 101))
    for row in counts:
        tally[row["kind"], int(row["label"]), row["percent"]] += row["n"]
    wrong, right = tally[:, :, ::-1].cumsum(axis=2)[:, :, ::-1].transpose(1, 0, 2)
    precise = (right > 0) & (right >= PRECISION * (right + wrong))
    thresholds = (float(p.argmax()) / 100 if p.any() else 2.0 for p in precise)
    return SpanModel(trees, tuple(thresholds))


def find_personal_data(
    docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's personal data as ``spans`` of (kind, start, end, certain).

    Positions count code points of the whole text, ends exclusive; spans are
    sorted by kind as in ``KINDS``, then by start.  ``certain`` marks what the
    fixed patterns accept; the model only adds to it.  NULL and empty texts
    have no spans.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                base = certain_spans(text or "")
                spans = [(*s, True) for s in base] + [(*s, False) for s in model.more_spans(text or "", base)]
                found.append([(KINDS[k], *rest) for k, *rest in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], [id_col, "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"`{id_col}` {kind}, spans array<struct<kind:string,start:int,end:int,certain:boolean>>"
    )
