"""Document operators against plain Python over small corpora with odd rows."""

import itertools
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ordersight.llm import contamination, line_chunks, quality, repeated_spans, shards, similar_documents, words
from tests.llm.corpus import documents, texts

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_of_whole_texts(spark):
    docs = documents(spark)
    got = Counter(map(tuple, quality.judge_documents(docs).select("input.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()))
    want = Counter()
    for row in docs.collect():
        text = row.text or ""
        words = SPACE.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        want[row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed] += 1
    assert got == want


def test_failed_lines_go_and_clean_documents_stay(spark):
    good = "This is a plain line of prose, long enough to be kept.\nAnother line follows it here, and it ends too."
    menu = good + "\nHome | News | Sport | Contact | About"
    rows = [good, menu, "\n".join(["Home | News | Sport | Weather | Contact | About | Help"] * 3) + "\nIt ends."]
    docs = documents(spark, rows).where("kept = 'own'").distinct()
    kept = {r.doc_id: r for r in quality.clean_documents(docs).collect()}
    assert set(kept) == {0, 1} and kept[1].text == good and kept[1].n_chars == len(good) and kept[1].key == "own"


def test_wrapped_text_and_other_scripts_stay(spark):
    plain = [t for t in texts()[:60] if len(t.split()) > 40]
    wrapped = ["\n".join(textwrap.fill(line, width) for line in t.split("\n")) for t in plain for width in (40, 72, 80)]
    # Made-up words in Hindi and Arabic letters, and full-width marks.
    rng = random.Random(4)
    word = lambda first: "".join(chr(first + rng.randrange(25)) for _ in range(3))
    scripts = ["\n".join(" ".join(word(first) for _ in range(12)) + mark for _ in range(4)) for first, mark in ((0x915, " \u0964"), (0x628, "\u061f"), (0x4E00, "\uff1f"))]
    titles = [t.title() for t in wrapped if t.isascii()]
    rows = [*plain, *wrapped, *scripts, *titles]
    menu = "\n".join("home news sport weather contact about help shop blog jobs press".split())
    docs = spark.createDataFrame(list(enumerate([*rows, menu, f"{rows[0]}\n{menu}"])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert got == dict(enumerate(rows)) | {len(rows) + 1: rows[0]}


def test_long_repeats_against_all_windows(spark):
    docs = documents(spark)
    rows = [(r.doc_id, SPACE.findall(r.text or "")) for r in docs.collect()]
    count = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for doc, words in rows:
        gone = {i + k for i in range(len(words) - 34) if count[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert sum(k[2] for k in want) > 500
    assert Counter(map(tuple, repeated_spans.remove_repeats(docs).collect())) == want


def test_similar_documents_against_all_pairs(spark):
    docs = documents(spark)
    rows = []
    for r in docs.collect():
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        rows.append((r.doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if a and 100 * len(a & rows[j][1]) >= 75 * len(a | rows[j][1]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((doc, len(s), names[group[i]]) for i, (doc, s) in enumerate(rows))
    got = similar_documents.group_documents(similar_documents.with_key(docs)).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == want
    kept = similar_documents.keep_one_per_group(docs)
    blank = sum(not s for _, s in rows)
    assert kept.columns == docs.columns and kept.count() == len({g for g, (_, s) in zip(group, rows) if s}) + blank


def test_few_edits_too_many_are_seen_without_comparing_sets(spark, monkeypatch):
    """Made-up versions of one text, each with edits of its own: any two differ a little too much, but for three copies."""
    rows = []
    for i in range(40):
        # Two versions have at most one of their seven places in common.
        places = {8 * (7 * j + (i // 7 * j + i) % 7) + 4 for j in range(7)}
        rows.append([f"e{i}-{k}" if k in places else f"w{k}" for k in range(400)])
    rows += [words[:-1] for words in rows[:3]]
    compared, linked_pairs = [], similar_documents.linked_pairs

    def counted(pairs, sets):
        compared.append(pairs.count())
        return linked_pairs(pairs, sets)

    monkeypatch.setattr(similar_documents, "linked_pairs", counted)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    got = similar_documents.group_documents(similar_documents.with_key(docs)).select("doc_id", "component_id").collect()
    assert dict(map(tuple, got)) == {i: i % 40 for i in range(43)}
    assert 3 <= sum(compared) <= 2 * len(rows)


@pytest.mark.parametrize("place_bits", [16, 58])
def test_repeated_words_where_few_bits_are_left_for_hashes(spark, monkeypatch, place_bits):
    """As in texts of many million words, where different windows agree in those bits."""
    monkeypatch.setattr(quality, "PLACE_BITS", place_bits)
    words = [f"w{i}" for i in range(100_000)]
    words[50_000:50_000] = words[5:15]
    text = " ".join(words)
    row = quality.judge_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("n_words", "word_chars", "n_repeat_words").first()
    assert tuple(row) == (100_010, len(text) - 100_009, 20)


def test_one_hash_for_several_passages(spark, monkeypatch):
    """With a hash of few values, only lines that really stand twice go."""
    monkeypatch.setattr(line_chunks, "HASH", "pmod(xxhash64({}), 3)")
    rows = ["A.\nB.", "C.\nD.", "E.\nF.", "G.\nH.", "A.\nB.", "I.\nJ.\nC.\nD."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_chunks.without_repeats(docs).select("input.doc_id", "text").collect()}
    assert [got[i] for i in range(4)] == rows[:4] and got[4] == "" and got[5] == "I.\nJ."


def test_repeated_line_chunks(spark):
    passage = "\n".join(f"Line {w} of the passage." for w in "a b c d e f g h i j k l".split())
    rows = [f"Alpha.\n{passage}\nOmega.", f"Beta.\n{passage}\nPsi.", "Unique one.\nUnique two.\nUnique three.", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.without_repeats(docs).select("input.doc_id", "text", "n_removed").collect()}
    assert [got[i].text for i in (0, 2, 3, 4)] == [rows[0], rows[2], None, ""]
    assert got[1].n_removed == 12 and got[1].text == "Beta.\nPsi."


def test_repeated_lines_against_all_pairs(spark):
    plain = [t for t in texts() if t]
    short = ["\n".join(t.split("\n")[-2:]) for t in plain[:30]]
    rows = [*plain, *(f"Before {i}.\n{t}\nAfter {i}." for i, t in enumerate(short)), *(t.replace("\n", "\n \n") for t in plain[30:50]), "\n\nA.\n\nB.\n", "A.\nB.\nC."]
    seen, want = set(), {}
    for doc, text in enumerate(rows):
        lines = text.split("\n")
        spoken = [i for i, line in enumerate(lines) if SPACE.search(line)]
        gone = set()
        for a, b in zip(spoken, spoken[1:]):
            if (lines[a], lines[b]) in seen:
                gone |= set(range(a, b + 1))
            seen.add((lines[a], lines[b]))
        want[doc] = len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in line_chunks.without_repeats(docs).select("input.doc_id", "text", "n_removed").collect()}
    assert got == want


@pytest.mark.parametrize("limit", [20_000, 5])
def test_contamination_against_all_windows(spark, limit):
    plain = texts()
    items = [(1, plain[3]), (2, plain[3]), (3, "Short item, here"), (4, None), (5, " - "), (10, plain[41]), (11, "again and " * 20)]
    rows = [*plain, "again and " * 50, " ".join(plain[3].split()[3:15]), " ".join(plain[3].split()[3:16]), "x " * 30 + "SHORT--item; here " + "y " * 20, "short item here"]
    docs = documents(spark, rows)
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = norm(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    want = Counter()
    for r in docs.collect():
        words, hit, found = norm(r.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        want[r.doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.scan_documents(docs, benchmark, ["doc_id"], "found", limit).collect()
    assert Counter((r.doc_id, r.found.n_words, sum(s.last - s.first + 1 for s in r.found.spans), tuple(sorted(r.found["items"]))) for r in got) == want
    assert contamination.original_spans("A, b--C d", [(1, 2)]) == [(3, 7)]


def test_a_large_benchmark_is_found_in_one_scan(spark):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(62))) for i in range(2000)]
    rows = [f"Before it. {' '.join(text.split()[i % 40 :][:13])}, after it." for i, text in items[::50]]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    assert len(contamination.item_blocks(benchmark, contamination.BLOCK_SEEDS)) == 1
    found = contamination.scan_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), benchmark, ["doc_id"], "found")
    assert "Scan parquet" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: (r.found["items"], [tuple(s) for s in r.found.spans]) for r in found.collect()} == {i: ([50 * i], [(2, 14)]) for i in range(40)}


def test_shards_against_plain_python(spark):
    docs = documents(spark)
    records = shards.slotted(docs, 64).cache()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter(map(tuple, records.select("doc_id", "size", "text_crc32").collect())) == want
    sizes = shards.slot_sizes(records)
    placed = shards.place_slots(sizes, 4)
    slot_map = spark.createDataFrame([(s, p, sizes[s], 1) for s, p in placed.items()], shards.MAP_SCHEMA)
    places, loads = defaultdict(list), Counter()
    for r in shards.assign_shards(records, slot_map).collect():
        places[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert sum(map(len, places.values())) == records.count() and all(sorted(p) == list(range(len(p))) for p in places.values())
    # The last slot given to the fullest shard went there because it was the emptiest.
    assert max(loads.values()) - min(loads.values()) <= max(sizes.values())


def test_rebalancing_moves_slots_only_to_the_new_shard():
    rng = random.Random(5)
    sizes = {slot: rng.randint(900, 1100) for slot in range(64)}
    placed = shards.place_slots(sizes, 4)
    grown = shards.rebalance(placed, sizes, 5)
    moved = [slot for slot in placed if grown[slot] != placed[slot]]
    assert all(grown[slot] == 4 for slot in moved if sizes[slot] > 0) and 11 <= len(moved) <= 14
    assert shards.rebalance(grown, sizes, 5) == grown


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality.clean_documents(docs).count() == 0
    assert line_chunks.drop_repeated_lines(docs).count() == 0
    assert repeated_spans.remove_repeats(docs).count() == 0
    assert similar_documents.keep_one_per_group(docs).count() == 0
    assert contamination.drop_contaminated(docs, benchmark).count() == 0
    assert shards.slotted(docs).count() == 0 and shards.place_slots({}, 8) == {}
    assert contamination.drop_contaminated(documents(spark), benchmark).count() == documents(spark).count()


def test_very_long_texts_are_read_in_pieces(monkeypatch):
    rng = random.Random(9)
    text = "".join(rng.choice(["word", "ünï", "x", " ", "  ", "\n"]) for _ in range(3_000_000))
    rows = pa.array(["a b", text, None, "", text[:50_000], "y" * 5_000_000 + " z"])
    tracemalloc.start()
    found = words.find_words(rows, repeated_spans.LETTERS)
    assert tracemalloc.get_traced_memory()[1] < 30 * 5_000_000 + 12 * rows.nbytes
    tracemalloc.stop()
    monkeypatch.setattr(words, "CHUNK_BYTES", 1 << 30)
    whole = words.find_words(rows, repeated_spans.LETTERS)
    assert all((getattr(found, name) == getattr(whole, name)).all() for name in ("first", "starts", "ends", "codes"))
    assert found.first.tolist() == [0, *itertools.accumulate(len(SPACE.findall(t or "")) for t in rows.to_pylist())]


def test_paths_of_slices_cover_all_windows(monkeypatch):
    rows = pa.array([" ".join(f"w{i % 500}" for i in range(n)) for n in (400, 34, 0, 35, 1000)])
    found = words.find_words(rows, repeated_spans.LETTERS)
    monkeypatch.setattr(repeated_spans, "SLICE_WORDS", 90)
    covered = Counter((t, p + k) for text, first, n, *_ in repeated_spans.sliced_paths(found) for t, p, m in zip(text.tolist(), first.tolist(), n.tolist()) for k in range(m))
    assert covered == Counter((t, p) for t, n in enumerate((400, 34, 0, 35, 1000)) for p in range(n - 34))


def test_frequent_signatures_leave_early(monkeypatch):
    """Made-up signatures in packed batches, some with very many holders, counted with little and with much room."""
    rng = np.random.default_rng(2)
    packed, want = [], defaultdict(set)
    for _ in range(40):
        views = np.zeros(50, similar_documents.VIEW)
        views["node"] = rng.integers(0, 900, 50)
        owner, signature = np.arange(50).repeat(3), np.where(rng.random(150) < 0.3, 7, rng.integers(8, 3000, 150)).astype("<u8")
        for node, s in zip(views["node"][owner].tolist(), signature.tolist()):
            want[s].add(node)
        packed.append((5, views.tobytes(), owner.astype("<u2").tobytes(), signature.view("<u2").reshape(-1, 4)[:, :3].tobytes()))
    want = {frozenset(nodes) for nodes in want.values() if len(nodes) > 1}
    for held, frequent in ((1 << 22, 1 << 16), (200, 20), (1000, 4)):
        monkeypatch.setattr(similar_documents, "HELD_SIGNATURES", held)
        monkeypatch.setattr(similar_documents, "FREQUENT", frequent)
        nodes, holders = defaultdict(set), defaultdict(set)
        for row in (r for batch in similar_documents.shared_in_bucket(5, iter(packed)) for r in batch.to_pylist()):
            nodes[row["signature"]].add(row["node"])
            holders[row["signature"]].add(row["holders"])
        assert {frozenset(n) for n in nodes.values()} == want
        assert all(holders[s] == {min(len(nodes[s]), frequent + 1)} for s in nodes)
