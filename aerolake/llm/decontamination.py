"""Find benchmark questions in documents, also when numbers, names or units were changed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.words import LETTERS_DIGITS, mix, slices, split_words
from aerolake.sources.tables import read_table

WINDOW = 8  # template tokens in a window
WIDER = (WINDOW, 16, 32, 64)  # sizes tried until a window of an item has enough plain words
LITERALS = 5  # of which this many at least are plain words
WINDOWS_NEEDED = 6  # matching windows of an item that make a leak, or all that it has
SLACK = 3  # tokens by which neighbouring windows of one copy may be shifted
FORM = 1 << 30
FILTER_BITS = 1 << 24
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s ms min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres kilometer kilometers kilometre kilometres "
    "mile miles foot feet inch inches gram grams kilogram kilograms pound pounds liter liters litre litres "
    "percent dollar dollars euro euros cent cents kmh mph kw kwh w v a hz khz mhz ghz kb mb gb tb degrees"
).split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
_units = np.sort(split_words(pa.array([" ".join(UNITS)])).hashes)
_byte = np.arange(256)
_DIGIT = (_byte >= 0x30) & (_byte <= 0x39)
_UPPER = (_byte >= 0x41) & (_byte <= 0x5A)
_LOWER = (_byte >= 0x61) & (_byte <= 0x7A)
_STOP = np.isin(_byte, [*b".!?:\n|\""])

_WINDOW_FIELDS = "id bigint, at int, key bigint, slots array<bigint>, kind int"


@dataclass
class Template:
    """Template tokens of a column's texts: text number, token and slot value of each."""

    text: np.ndarray
    token: np.ndarray
    value: np.ndarray


def _lower_words(column: pa.Array) -> np.ndarray:
    """Hashes of the words in lower case by Unicode rules; as many words as in the text itself."""
    try:
        lower = pc.utf8_lower(column)
    except pa.ArrowInvalid:  # bytes that are no UTF-8
        texts = [(text or b"").decode("utf-8", "replace") for text in column.cast(pa.binary()).to_pylist()]
        lower = pc.utf8_lower(pa.array(texts, pa.string()))
    return split_words(lower, LETTERS_DIGITS).hashes


def exact_words(column: pa.Array) -> Template:
    """Every word stands for itself."""
    words = split_words(column, LETTERS_DIGITS)
    return Template(words.text_of_word(), _lower_words(column), np.zeros(len(words.hashes), np.uint64))


def template(column: pa.Array, names: bool = True) -> Template:
    """Words, with placeholders for what a changed question replaces.

    Words are runs of letters and digits.  A word with digits becomes a number placeholder, a
    known unit after a number a unit, a capitalised word inside a sentence a name; a run of
    equal placeholders counts as one.  The other words stand for themselves.  Slot values are
    hashes of what the placeholders replaced, 0 at plain words.  Sentences mostly in capitals
    have no names, as nothing tells them apart; without ``names`` no sentence has.
    """
    words = split_words(column, LETTERS_DIGITS)
    n = len(words.hashes)
    if not n:
        return exact_words(column)
    hashes = _lower_words(column)
    text = words.text_of_word()
    digits = np.r_[0, np.cumsum(_DIGIT[words.data])]
    number = digits[words.ends] > digits[words.starts]
    first = np.zeros(n, bool)
    first[words.first[:-1][words.counts > 0]] = True
    after_number = np.r_[False, number[:-1]] & ~first
    unit = ~number & after_number & (_units[np.searchsorted(_units, hashes).clip(max=len(_units) - 1)] == hashes)
    stops = np.r_[0, np.cumsum(_STOP[words.data])]
    opens = first | (stops[words.starts] > stops[np.r_[0, words.ends[:-1]][:n]])
    head = words.data[words.starts]
    accented = (head == 0xC3) & (words.data[np.minimum(words.starts + 1, len(words.data) - 1)] < 0x9F)
    follower = words.data[np.minimum(words.starts + 1, len(words.data) - 1)]
    capital = (_UPPER[head] & ~_UPPER[follower]) | accented
    sentence = np.cumsum(opens)
    more_upper = np.r_[0, np.cumsum(_UPPER[words.data].astype(np.int64) - _LOWER[words.data])]
    loud = np.bincount(sentence, more_upper[words.ends] - more_upper[words.starts])[sentence] > 0
    name = capital & ~opens & ~number & ~unit & ~loud & names
    slot = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, np.uint64(0))))
    again = np.r_[False, (slot[1:] == slot[:-1]) & (slot[1:] > 0)][:n] & ~first
    keep = np.flatnonzero(~again)
    value = hashes.copy()
    for i in np.flatnonzero(again):  # a name of several words is one value
        value[i] = mix(value[i - 1 : i] * np.uint64(3) + value[i : i + 1])[0]
    last = np.r_[keep[1:], n] - 1
    value = np.where(slot[keep] > 0, value[last], np.uint64(0))
    token = np.where(slot[keep] > 0, slot[keep], hashes[keep])
    return Template(text[keep], token, value)


def windows(tokens: Template, size: int, exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``size`` tokens of a text: (text number, position, key, slot values).

    Runs with too few plain words are left out.
    """
    n = max(0, len(tokens.text) - size + 1)
    begin = np.flatnonzero(tokens.text[:n] == tokens.text[size - 1 :][:n])
    key = np.full(len(begin), size + (exact << 32), np.uint64)
    slots = np.zeros((len(begin), size), np.uint64)
    for i in range(size):
        key = mix(key ^ tokens.token[begin + i])
        slots[:, i] = tokens.value[begin + i]
    good = (slots == 0).sum(1) >= min(LITERALS, size)
    begin = begin[good]
    text = tokens.text[begin]
    return text, (begin - np.searchsorted(tokens.text, text)).astype(np.int32), key[good], slots[good]


def item_windows(text: str | None, names: bool = True) -> tuple[int, bool, tuple[np.ndarray, ...]]:
    """A question's windows, with their size and whether they are of exact words.

    Short questions have one window of all tokens.  Where numbers and names leave too few plain
    words, windows are widened; if that does not help, they are of exact words.
    """
    column = pa.array([text], pa.string())
    tokens = template(column, names)
    for size in WIDER:
        size = min(size, len(tokens.text))
        if size and len((found := windows(tokens, size))[0]):
            return size, False, found
    words = exact_words(column)
    size = max(1, min(WINDOW, len(words.text)))
    return size, True, windows(words, size, True)


def _rows(ids: pa.Array, size: int, exact: bool, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    text, at, key, slots = found
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(key) + 1, dtype=np.int32) * size), pa.array(slots.astype(np.int64).ravel()))
    kind = pa.array(np.full(len(key), 2 * size + exact, np.int32))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(text)), pa.array(at), pa.array(key.view(np.int64)), lists, kind], names=["id", "at", "key", "slots", "kind"]
    )


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: windows of the questions of (id, text) rows.

    Those with names have a second form, for texts in capitals; its positions start at ``FORM``.
    """
    for batch in batches:
        for i, text in enumerate(batch["text"].to_pylist()):
            own = batch["id"].slice(i, 1)
            size, exact, found = item_windows(text)
            yield _rows(own, size, exact, found)
            size, exact, (number, at, key, slots) = item_windows(text, names=False)
            if not np.array_equal(key, found[2]):
                yield _rows(own, size, exact, (number, at + np.int32(FORM), key, slots))


def _document_rows(wanted: bytes, kinds: list[int]):
    """Task function: windows of (id, text) rows of the given kinds, only those whose key bits ``wanted`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(wanted, np.uint8)).view(bool)
        for batch in slices(batches, "text"):
            tokens = {exact: (exact_words if exact else template)(batch["text"]) for exact in {kind % 2 for kind in kinds}}
            for kind in kinds:
                size, exact = divmod(kind, 2)
                found = windows(tokens[exact], size, bool(exact))
                hit = bits[(found[2] % np.uint64(FILTER_BITS)).astype(np.int64)]
                yield _rows(batch["id"], size, bool(exact), tuple(part[hit] for part in found))

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, windows_needed: int = WINDOWS_NEEDED) -> DataFrame:
    """Pairs of ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``) rows that leak.

    Both sides become template windows, which are joined on their hash.  Slots are checked over
    each copy of the item in the document: a value must always be replaced by the same value, and
    windows that break this do not count.  A pair is a leak when ``windows_needed`` windows
    of the item match, or all of a shorter item; an item of one or two words is found wherever
    these stand.  Returns ``doc_id``, ``item_id``, ``matched``
    (windows of the item found), ``item_windows`` and ``changed_slots`` (values that differ in the fullest copy;
    above 0 the question was re-parameterised).

    Before the join, documents' windows pass a bit set of the benchmark's keys.  It always has
    2 MB; a larger benchmark only lets more windows through to the join.  Null or empty texts
    match nothing, null ids are left out, repeated rows count once, and empty tables give an
    empty result.
    """
    items = benchmark.selectExpr("cast(item_id as bigint) id", "cast(text as string) text").where("id is not null")
    items = items.mapInArrow(_item_rows, _WINDOW_FIELDS).dropDuplicates()
    items = items.withColumn("form", F.col("at") >= FORM)
    keys = items.select(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"), "kind").distinct().toArrow()
    bits = np.zeros(FILTER_BITS, bool)
    bits[keys["bit"].to_numpy()] = True
    kinds = sorted(set(keys["kind"].to_pylist()))
    found = (
        docs.selectExpr("cast(doc_id as bigint) id", "cast(text as string) text")
        .where("id is not null")
        .mapInArrow(_document_rows(np.packbits(bits).tobytes(), kinds), _WINDOW_FIELDS)
    )
    pairs = found.select(F.col("id").alias("doc_id"), F.col("at").alias("their_at"), F.col("slots").alias("theirs"), "key").join(
        items.select(F.col("id").alias("item_id"), "form", "at", F.col("slots").alias("ours"), "key"), "key"
    )
    sizes = items.groupBy(F.col("id").alias("item_id"), "form").agg(F.count_distinct("at").alias("item_windows"))
    # Windows of one copy of an item lie equally far from their places in the item, but for
    # a few words put in or left out; a larger step begins another copy.
    in_order = Window.partitionBy("doc_id", "item_id", "form").orderBy("shift")
    pairs = (
        pairs.withColumn("shift", F.col("their_at") - F.col("at"))
        .select("doc_id", "item_id", "form", "at", "shift", "ours", "theirs")
        .distinct()
        .join(sizes, ["item_id", "form"])
        .withColumn("step", F.col("shift") - F.lag("shift").over(in_order))
        .withColumn("begins", (F.col("step") > F.least(F.lit(SLACK), F.col("item_windows") - 1)).cast("int"))
        .withColumn("copy", F.coalesce(F.sum("begins").over(in_order), F.lit(0)))
        .select("doc_id", "item_id", "form", "copy", "at", "ours", "theirs", "item_windows")
    )
    # Of the replacements seen for a value, the most frequent one holds; ties go to the smaller.
    place = ["doc_id", "item_id", "form", "copy"]
    slots = (
        pairs.select(*place, F.explode(F.arrays_zip("ours", "theirs")).alias("s"))
        .where("s.ours != 0")
        .groupBy(*place, F.col("s.ours").alias("value"), F.col("s.theirs").alias("other"))
        .count()
        .groupBy(*place, "value")
        .agg(F.max_by("other", F.struct("count", F.expr("-cast(other as decimal(20))"))).alias("other"))
        .groupBy(*place)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("value", "other"))).alias("held"),
            F.count_if(F.col("value") != F.col("other")).alias("changed_slots"),
        )
    )
    consistent = F.forall(
        F.arrays_zip("ours", "theirs"),
        lambda s: (s["ours"] == 0) | F.coalesce(F.element_at("held", s["ours"]) == s["theirs"], F.lit(False)),
    )
    # An item with other text in between is found in parts, so windows of all copies count.
    return (
        pairs.join(slots, place, "left")
        .where(consistent)
        .groupBy(*place, "item_windows")
        .agg(F.collect_set("at").alias("places"), F.coalesce(F.max("changed_slots"), F.lit(0)).alias("changed_slots"))
        .groupBy("doc_id", "item_id", "form", "item_windows")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
            F.max_by("changed_slots", F.struct(F.size("places"), -F.col("changed_slots"))).alias("changed_slots"),
        )
        .where(F.col("matched") >= F.least(F.lit(windows_needed), "item_windows"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("matched", "item_windows", "changed_slots"), F.struct("matched", ~F.col("form"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
