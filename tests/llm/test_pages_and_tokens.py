"""Page operators, packing and token output on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordersight.llm import extraction, packing, training_order, url_rules
from ordersight.llm.tables import stored
from tests.llm.corpus import documents, texts

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies")


def test_longest_rule_wins(spark):
    urls = [None, "nothing", "http://Blog.Example.ORG/es/1?x", "https://example.org/en/12", "http://example.org/en/2#a", "http://a.com/fr/", "http://com/de/x",
            "http://a.net/fr/", "http://notexample.org/es/", "http://example.org", "http://example.org/es/?http://a.com/fr/", "http://example.org/es/"] * 2
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def want(host, path):
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    rows = url_rules.judge_urls(pages, rules).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    assert all((r.rule, r.verdict) == want(r.host, r.path) for r in rows)
    by_id = {r.page_id: r for r in rows}
    assert (by_id[2].host, by_id[2].path, by_id[2].rule) == ("blog.example.org", "/es/1", "example.org/es/") and by_id[0].host == ""


def test_main_text_of_pages():
    article = "<h1>Title</h1><p>First <b>bold</b> part &amp; more\n words in a line.<p>Second part<br>of the text, also long.</p>"
    page = f"""<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav>
        <div class="cookie-notice">We use cookies a lot, and say so at length.</div><article>{article}
        <form><p>Sign up</p></form></article><div id="comments"><p>A reader's long comment, as long as the text.</p></div><footer>End</footer>"""
    want = "Title\nFirst bold part & more words in a line.\nSecond part of the text, also long."
    assert extraction.main_text(page) == want
    assert extraction.main_text(f"<body><div>{article}</div><div>{article}</div></bo") == f"{want}\n{want}"
    assert [extraction.main_text(x) for x in (None, "", "<p>", "plain <")] == ["", "", "", "plain <"]
    # Fifty thousand open elements take as long as fifty thousand closed ones.
    assert extraction.main_text("<div><p>" * 25_000 + "deep text") == "deep text"
    assert extraction.main_text("<p><table>" + "<div>" * 50_000 + "deep text") == "deep text"


def test_names_that_only_contain_a_word_keep_the_article():
    article = "<p>First part of the text, which is long enough.</p><p>Second part of the text, also long.</p>"
    want = "First part of the text, which is long enough.\nSecond part of the text, also long."
    comments = '<div class="comments-area"><article class="comment-body"><p>A comment.</p></article></div>'
    for name in ("content has-sidebar", "no-sidebar", "post no-comments", "sidebar-right", "sidebar"):
        assert extraction.main_text(f'<body><div class="{name}"><div>{article}</div></div>{comments}</body>') == want
        assert extraction.main_text(f'<body><div id="{name}"><article>{article}</article>{comments}</div></body>') == want
    long = f'<div id="comments">{"<p>A long comment on the text.</p>" * 20}</div>'
    assert extraction.main_text(f"<body><article>{article}</article>{long}</body>") == want


def test_best_fit_decreasing_against_a_search():
    rng = random.Random(2)
    for _ in range(200):
        length = rng.choice([5, 8, 17, 64])
        lengths = [rng.randint(1, length) for _ in range(rng.randint(0, 50))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= n]
            room = min(fitting) if fitting else length
            if fitting:
                rooms.remove(room)
            rooms.append(room - n)
        ends = {}
        for n, (sequence, offset) in sorted(zip(lengths, packing.best_fit_decreasing(lengths, length)), key=lambda x: x[1]):
            assert offset == ends.get(sequence, 0)
            ends[sequence] = offset + n
        assert sorted(length - e for e in ends.values()) == sorted(rooms)


@needs_vocabulary
def test_word_ids_joined_are_those_of_the_text():
    """Made-up texts of letters that change when composed or lowered, marks, odd white space and special tokens."""
    rng = random.Random(3)
    pieces = [*"aBc' .,!<|>01\x1c\x85\u2028\xa0\u3000\u200b\u0301\u0130\u0958\u01c5\u00df\ufb01\u4e2d\n\t\x00", "<|endoftext|>", "don't", "hello ", "\u00e9t\u00e9, "]
    texts = [None, "", " ", *("".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(3000))]
    ids, edges = packing.word_tokenizer(packing.default_vocabulary()).encode(pa.array(texts))
    whole = Tokenizer.from_file(packing.default_vocabulary())
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


@needs_vocabulary
def test_packed_ids_are_the_tokenizers(spark):
    docs = documents(spark)
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    want = sorted(str([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]) for r in docs.collect())
    pieces, texts = packing.pack_documents(docs.dropDuplicates(["doc_id", "text"]), packing.default_vocabulary(), 128).collect(), {}
    for p in sorted(pieces, key=lambda p: p.start):
        texts.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    assert all(p.offset + p.length <= 128 for p in pieces)
    whole = [str(np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.length == p.doc_tokens]
    assert whole and set(whole) <= set(want)


@needs_vocabulary
def test_packed_rows_over_many_tasks(spark):
    """Every returned column against plain Python: ids, places and checksums of all pieces."""
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(32)
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    pieces = packing.pack_documents(docs, packing.default_vocabulary(), 128, payload=zlib.crc32, payload_type="ids_crc32 bigint").collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for r in docs.collect():
        ids, at = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID], "<u4"), 0
        for p in sorted(by_doc.pop(r.doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert packing.pack_documents(docs.limit(0), packing.default_vocabulary()).count() == 0


def test_permutation():
    for n in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 5).tolist()) == list(range(n))
    assert training_order.permute(np.arange(100), 100, 5).tolist() != training_order.permute(np.arange(100), 100, 6).tolist()


@needs_vocabulary
def test_shards_round_trip_and_resume(spark, tmp_path):
    sequences = stored(training_order.token_sequences(documents(spark), packing.default_vocabulary(), 64), "sequences")
    placed = training_order.in_training_order(sequences, per_shard=8)
    training_order.write_shards(placed, str(tmp_path / "shards"))
    read = lambda first: {r.slot: zlib.crc32(np.array(r.ids, "<u2").tobytes()) for r in training_order.read_shards(spark, str(tmp_path / "shards"), first, 64, 8).collect()}
    want = {r.slot: r.ids_crc32 for r in placed.collect()}
    assert sorted(want) == list(range(len(want))) and read(0) == want
    assert read(21) == {slot: crc for slot, crc in want.items() if slot >= 21}


@needs_vocabulary
def test_shards_hold_the_tokenizers_ids(spark, tmp_path):
    """All sequences end to end are all texts end to end, for documents read by one task."""
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    placed = training_order.in_training_order(stored(training_order.token_sequences(docs, packing.default_vocabulary(), 64), "sequences"), per_shard=8)
    training_order.write_shards(placed, str(tmp_path / "shards"))
    read = {r.slot: r.ids for r in training_order.read_shards(spark, str(tmp_path / "shards"), 0, 64, 8).collect()}
    whole = [i for r in sorted(placed.select("number", "slot").collect()) for i in read[r.slot]]
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    want = [i for text in rows for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]]
    assert whole[: len(want)] == want and set(whole[len(want) :]) <= {training_order.PAD_ID} and len(whole) - len(want) < 64


def test_no_pages_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    assert extraction.extract_text(pages).count() == 0 and url_rules.judge_urls(pages, rules).count() == 0
