"""Corpus operators against brute force, round trips and odd rows; all texts are made up."""

import gzip
import hashlib
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from aerolake.llm import (
    chat, decontamination, elias_fano, language_model, mixing, near_duplicates, near_vectors, packing,
    toxicity, web_archive,
)
from aerolake.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, size int, score double, label string"


def documents(spark, texts, sources=(None, "b", "a")):
    """Texts as documents, with columns whose names operators use for their own results."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], 7, 1.0, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [None, "", " \n", "one", "one", "Two words", "word " * 3000]
    for _ in range(25):
        words = [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(rng.randrange(3, 90))]
        made.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
    return made


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


def components(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_words_are_split_at_ascii_white_space(texts):
    words = split_words(pa.array(texts))
    assert [len(tokens(t)) for t in texts] == words.counts.tolist()


def test_elias_fano_round_trip():
    for values, universe in (([], 5), ([0, 0, 3, 3, 900], 1000), (range(50), 50), ([2**40 - 1], 2**40)):
        assert elias_fano.decode(elias_fano.encode(np.array(values, np.uint64), universe)).tolist() == list(values)


def test_near_duplicates_equal_brute_force(spark, texts):
    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(tokens(t)) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(range(len(texts)), links)
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_language_model_base_is_exact_and_probabilities_sum_to_one(spark):
    learnt = ["a b a", "b a c", None]
    asked = [f"a {w}" for w in ("a", "b", "c", "unseen")]
    rows = language_model.score_documents(documents(spark, learnt + asked + ["a"]), F.col("doc_id") < 3).collect()
    got = {r["doc_id"]: r for r in rows}
    counts = {b"a": 3, b"b": 2, b"c": 1, "end": 3}
    base = lambda words: sum(math.log10((counts.get(w, 0) + 1) / (9 + 4 + 1)) for w in [*words, "end"])
    for i, text in enumerate(learnt + asked):
        assert got[i]["base_score"] == pytest.approx(base(tokens(text)))
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens(text)) + 1, 9)
    assert got[6]["n_known"] == 2
    assert all(r["score"] < 0 for r in rows)


def test_packing_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    ranks = packing.read_ranks(path)
    word = {i: t for t, i in ranks.items()}
    parts = {}
    for row in packing.pack_documents(documents(spark, texts), path, length=64, group_tokens=500).collect():
        ids, ends = np.frombuffer(row["input_ids"], "<u2"), row["cumulative_lengths"]
        assert len(ids) == 64 and row["position_resets"] == ends[:-1]
        for a, b, doc, at in zip(ends, ends[1:], row["doc_ids"], row["doc_offsets"]):
            parts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    for doc, text in enumerate(texts):
        ids = [i for _, part in sorted(parts[doc]) for i in part]
        assert ids[-1] == len(ranks) and b"".join(word[i] for i in ids[:-1]).decode() == (text or "")


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit_decreasing([7, 5, 3, 5], 10)
    assert best(bins) == [[0, 2], [1, 3]]


def best(bins):
    return sorted(sorted(b) for b in bins)


def test_mix_reaches_its_targets(spark):
    docs = documents(spark, ["w " * (i % 9) for i in range(900)])
    rows = mixing.mix_sources(docs).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == 900 and all(0 <= r["copies"] <= 3 for r in rows)
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(sum(r["size"] for r in rows) * weight / 6)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=10)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_changed_questions_are_found(spark):
    question = "A train leaves the old station and travels 60 km in 2 hours while Maria waits, how fast does it go on its way home"
    changed = question.replace("60", "75").replace("2 hours", "3 hours").replace("Maria", "Peter")
    other = "The garden holds many green plants that grow near the quiet river all summer long without any rain at all"
    docs = documents(spark, [f"Intro text. {question} The end.", f"See below. {changed} Done.", other, None, "", question[:40]])
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert set(got) == {0, 1} and got[0]["changed_slots"] == 0 < got[1]["changed_slots"]


def leaks(spark, texts, items):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_leaks(documents(spark, texts), items).collect()}


def test_short_and_number_dense_questions_are_found(spark):
    items = [
        "Who wrote the old song?",
        "Add 12 and 7 to 30 then 4 or 9 by 11 less 5 is 8",
        "3 + 4 * 12 = 51",
    ]
    texts = [f"Many green plants grow near the river. {item} They need rain in summer." for item in items]
    assert set(leaks(spark, [*texts, items[0], "Who wrote the new song, and 3 + 4 * 12 = 52"], items)) == {(0, 0), (1, 1), (2, 2), (3, 0)}


def test_questions_are_found_beside_their_variants(spark):
    item = "A shop sells 12 red pens for 30 coins and then 45 blue pens for 60 coins to 7 pupils of the 8 schools in town"
    variants = []
    for shift in range(1, 4):
        variants.append(re.sub(r"\d+", lambda m: str(int(m[0]) + shift * (1 + int(m[0]) % 4)), item))
    texts = [". ".join([item, *variants]), ". ".join(variants), f"{variants[0]}. {item}"]
    got = leaks(spark, texts, [item])
    assert set(got) == {(0, 0), (1, 0), (2, 0)} and all(r["matched"] == r["item_windows"] for r in got.values())
    assert got[0, 0]["changed_slots"] == got[2, 0]["changed_slots"] == 0 < got[1, 0]["changed_slots"]


def test_questions_in_capitals_are_found(spark):
    items = [
        "Où est allé le élève étranger à midi, et qui a été à l'école après une journée très agitée à Évry",
        "When did Maria tell Peter that a letter to Anna was lost, and did Paul or Rosa find it near Rome",
    ]
    broken = F.concat(F.lit(bytearray(b"\xff ")), F.encode("text", "UTF-8")).cast("string")  # made-up damage
    docs = documents(spark, [f"READ THIS. {item.upper()}. THE END." for item in items])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for texts in (docs, docs.withColumn("text", broken)):
        got = decontamination.benchmark_leaks(texts, table).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1)} and len(got) == 2


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(30)) for _ in range(40)) for _ in range(400)]
    docs = documents(spark, [t + " vilest words" * (i % 4 == 0) for i, t in enumerate(plain)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 402
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < toxicity.THRESHOLD


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.repeat(base, 6, 0) + rng.normal(size=(240, 16)) * 0.2
    vectors[5] = vectors[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[0].tolist(), None), (904, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1))
    links = [(a, b) for a, b in near.tolist() if a % 2 == b % 2]
    want = components(range(240), links)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(table, shard_vectors=50).collect()}
    assert all(got[i]["component_id"] == want[i] for i in range(240))
    assert sum(r["n_links"] for r in got.values()) == 2 * len(links)
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i, _, _ in odd)


def test_chat_layouts_and_round_trip(spark):
    said = "</s>[INST] \\ok [/INST]<|end|>\n"
    assert chat.read_turn(chat.format_turn("us\ner", said)[0]) == ("us\ner", said)
    assert not re.search(r"</s>|\[/?INST\]|<\|end\|>", chat.escape(said))
    pair = [("user", "q"), ("assistant", "a")]
    for record in (
        {"prompt": "q", "response": "a", "extra": {"x": 1}},
        {"instruction": "q", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    ):
        assert chat.record_turns(record) == pair
    assert chat.record_turns({"unknown": 1}) is None
    rows = [(1, 1, "assistant", said), (1, 0, "user", None), (2, 0, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_table_digests(table).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[1]["loss_chars"] == len(said)


def test_derived_records_refer_to_their_response(spark):
    page = "<html><title>T &amp; U</title><script>x</script><p>Hello<br>there</p><a href='/x'>link</a></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}"
    record = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    rows = [(1, record.encode()), (2, None), (3, b"broken")]
    got = web_archive.derived_records(spark.createDataFrame(rows, "page_id long, record binary")).collect()
    assert [(r["page_id"], r["warc_type"], r["refers_to"]) for r in got] == [(1, "metadata", "<urn:x>"), (1, "conversion", "<urn:x>")]
    headers, text = web_archive.parse_record(bytes(got[1]["record"]))
    assert text.decode() == "T & U\nHello\nthere\nlink" and headers["WARC-Refers-To"] == "<urn:x>"


def response(body, *http_headers, kind="WARC-Type: response"):
    http = "\r\n".join(["HTTP/1.1 200 OK", *http_headers]).encode() + b"\r\n\r\n" + body
    return f"WARC/1.1\r\n{kind}\r\nwarc-record-id: <urn:x>\r\n\r\n".encode() + http


def test_encoded_and_binary_responses():
    page = b"<TITLE>T</TITLE><STYLE>p{}</STYLE>a &lt; b < c<br>d <!-- x --> e <a class=y HREF=/z>f</a>"
    text = "T\na < b < c\nd e f"
    chunks = b"".join(b"%x;q\r\n%s\r\n" % (len(c), c) for c in (page[:7], page[7:])) + b"0\r\n\r\n"
    for body, headers in (
        (page, ()), (gzip.compress(page), ("content-encoding: gzip",)), (chunks, ("Transfer-Encoding: Chunked",)),
        (page, ("Content-Encoding: gzip", "Content-Type: text/html")),
    ):
        about, converted = [web_archive.parse_record(r[-1])[1].decode() for r in web_archive.derive(response(body, *headers, kind="warc-type: response"))]
        assert converted == text and about.startswith("title: T\r\noutlink: /z\r\n")
    image = web_archive.derive(response(b"\x89PNG\0\0", "Content-Type: image/png"))
    assert [r[0] for r in image] == ["metadata"]
    assert web_archive.derive(response(page, kind="WARC-Type: request")) == []


@pytest.mark.parametrize("piece", ["<a x ", "<!-- ", "<script>", "<title>", "<", "<a href=", "</", "<!-- -->", "&amp", "<a>"])
def test_broken_pages_take_no_longer(piece):
    start = time.process_time()
    web_archive.derive(response(piece.encode() * (1_000_000 // len(piece)), "Content-Type: text/html"))
    assert time.process_time() - start < 10


def test_long_white_space_keeps_its_token_ids():
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))
    encoding = tiktoken.Encoding("ranks", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for space in (" ", "\n", " \n\t", "\u3000"):
        run = space * 12_000
        for text in (f"one{run}two", f"{run}.", f"it's{run}", f"{run}x{run}\n\x1f{run} 7"):
            assert packing.encode_text(encoding, text) == encoding.encode_ordinary(text)
    assert len(packing.encode_text(encoding, "a" + " " * 2_000_000 + "b")) > 2
