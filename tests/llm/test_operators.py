"""Every operator against a plain statement of its result, and on an empty table."""

import hashlib
import os
import random

import numpy as np
import pytest
import references as ref

from textvec.llm import (
    exact_copies, license_scan, near_duplicates, packing, repeated_paragraphs, repetition, stages, subwords, toxicity, url_filter, verbatim, warc,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_license_phrases_stand_where_the_words_do(docs, texts, none):
    phrases = {t.text: t.label for t in license_scan.PHRASES}
    found = license_scan.scan_licenses(docs).collect()
    got = sorted((r.doc_id, r.n_words, r.places, r.first_word or 0, r.last_word or 0, r.phrase_labels) for r in found)
    want = sorted((i, n, k, a or 0, b or 0, labels) for i, t in texts for n, k, a, b, labels in [ref.phrase_places(t, phrases)])
    assert got == want
    assert {r.doc_id: r.labels for r in found}[15] == ["apache-2.0"]
    assert license_scan.scan_licenses(none).count() == 0


def test_phrases_across_window_edges_count_once(spark):
    text = " ".join(["filler"] * 31 + ["cc", "by"] + ["filler"] * 30 + ["cc", "by", "cc", "by"])
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.places, row.first_word, row.last_word) == (3, 31, 65)


def test_exact_copies(docs, texts, none):
    want = ref.exact_groups(texts)
    got = exact_copies.exact_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == sorted((i, *want[i, t]) for i, t in texts)
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert exact_copies.exact_copies(none).count() == 0


def test_chunks_make_up_the_text(spark):
    text = "".join(f"Sentence number {i} is here. " for i in range(4000)) + "x" * 70000
    chunks = exact_copies.chunked_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("place").collect()
    assert "".join(c.chunk for c in chunks) == text.lower() and len(chunks) > 20


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, none, size):
    want = ref.near_groups(texts, size, 80)
    got = near_duplicates.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicates(none, size).count() == 0


def test_repeated_passages_are_found_inside_other_text(docs, none):
    rows = repeated_paragraphs.repeated_paragraphs(docs).collect()
    assert {10, 11} <= {r.doc_id for r in rows} and not {5, 6, 7, 8, 13} & {r.doc_id for r in rows}
    assert {r.keep_id for r in rows if r.doc_id == 11} == {10}
    assert repeated_paragraphs.repeated_paragraphs(none).count() == 0


def repeated_texts(spark, texts):
    """(id, text, kept) of what repeats among ``texts``, numbered from 0."""
    rows = repeated_paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {(r.doc_id, texts[r.doc_id][r.start : r.end].strip(), r.kept) for r in rows}


def test_passages_inside_sentences_are_found_whole(spark):
    passage = " ".join(f"copied{i}" for i in range(25))
    around = lambda name: " ".join(f"{name}{i}" for i in range(40))
    texts = [f"{around('a')} {passage} {around('b')}", f"{around('c')}\n{passage} {around('d')}", " ".join(["again"] * 60)]
    assert repeated_texts(spark, texts) == {
        (0, passage, True), (1, passage, False), (2, " ".join(["again"] * 25), True), (2, " ".join(["again"] * 35), False),
    }
    assert not repeated_texts(spark, [t.replace("copied24 ", f"other{i} ") for i, t in enumerate(texts[:2])])


def test_passages_of_short_lines_and_without_spaces_are_found(spark):
    menu = "\n".join(f"Dish{i} {i}.50" for i in range(20))
    signs = "".join(chr(0x4E00 + 37 * i) for i in range(40))
    texts = [f"Lunch\n{menu}\nBread", f"Evening card\n{menu}\nWine", f"甲乙{signs}丙", f"丁{signs}戊己"]
    assert {(0, menu, True), (1, menu, False), (2, signs, True), (3, signs, False)} <= repeated_texts(spark, texts)


def test_every_repeat_is_found(spark):
    """By brute force: the words covered are those of every window that stands earlier too."""
    chance = random.Random(3)
    phrases = [[f"w{chance.randrange(40)}" for _ in range(chance.choice([3, 9, 30, 45]))] for _ in range(12)]
    texts = [sum(chance.choices(phrases, k=chance.randrange(1, 9)), []) + [f"own{i}"] for i in range(60)] + [["a", "b", "c"] * 40, []]
    want, seen = set(), {}
    for i, words in enumerate(texts):
        for at in range(len(words) - 24):
            first = seen.setdefault(tuple(words[at : at + 25]), (i, at))
            if first[0] != i or at >= first[1] + 25:
                want |= {(i, at + k) for k in range(25)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = set()
    for r in verbatim.verbatim_repeats(docs).filter("not kept").collect():
        before = " ".join(texts[r.doc_id])[: r.start].count(" ")
        got |= {(r.doc_id, before + k) for k in range(r.words)}
    assert got == want and len(want) > 1000


def test_paragraphs_are_found_again_in_other_text(spark):
    """An edit in a long paragraph leaves it similar; all others are equal."""
    words = [f"w{i * i % 7919}" for i in range(3000)]
    edited = [f"new{i}" for i in range(40)] + words[:1500] + ["edited"] + words[1501:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    rows = repeated_paragraphs.paragraph_rows(docs, 5, 4, 25, "doc_id", "text").collect()
    nodes = [{r.node for r in rows if r.id == i} for i in (1, 2)]
    assert len(nodes[0]) > 30 and len(nodes[0] - nodes[1]) <= 4 and min(r.words for r in rows) >= 25


def test_paragraphs_with_small_edits_are_found(spark):
    words = [f"w{i * i % 7919}" for i in range(6000)]
    texts = [" ".join(words), " ".join(f"edited{i}" if i % 150 == 75 else w for i, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [texts[1][r.start : r.end] for r in repeated_paragraphs.repeated_paragraphs(docs).collect() if r.doc_id == 1 and not r.kept]
    assert sum("edited" in text for text in found) >= 5


def test_repetition_statistics(docs, texts, none):
    got = repetition.repetition_rules(docs).collect()
    have = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert have == sorted((i, *ref.text_statistics(t)) for i, t in texts)
    assert [r.doc_id for r in got if r.repetitive] == [12]
    assert repetition.repetition_rules(none).count() == 0


def test_repeat_lengths_by_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(50):
        texts, words = np.sort(rng.integers(0, 3, 40)), rng.integers(0, 3, 40).astype(np.uint64)
        want = []
        for i in range(40):
            best = 0
            for j in np.flatnonzero(texts == texts[i]):
                n = 0
                while j != i and max(i, j) + n < 40 and texts[i + n] == texts[j + n] == texts[i] and words[i + n] == words[j + n]:
                    n += 1
                best = max(best, n)
            want.append(best)
        assert repetition.repeat_lengths(texts, words).tolist() == want


def test_every_combination_that_fills_a_window_is_tried():
    assert len(packing.filling_combinations(np.ones(1025, int))) == round(1027**2 / 12)


def test_packing_holds_every_token_once(docs, texts, none):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    rows = packing.pack_documents(docs, RANKS, 64).collect()
    want = []
    for i, t in texts:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        want += [(i, s, len(ids[s : s + 64]), ref.crc(ids[s : s + 64]), len(ids)) for s in range(0, len(ids), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) == max(ends) + 1
    assert packing.pack_documents(none, RANKS, 64).count() == 0


@pytest.mark.parametrize("chunk", [40, 1 << 17])
def test_subwords_equal_the_library_and_decode_back(docs, texts, none, chunk):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = subwords.decode_texts(subwords.encode_texts(docs, PIECES, chunk), PIECES).collect()
    assert sorted((r.doc_id, list(r.ids), r.text) for r in rows) == sorted((i, plain.encode(t or ""), t or "") for i, t in texts)
    assert subwords.encode_texts(none, PIECES).count() == 0


PAGES = [
    (1, "http://a.Example.org/en/12?x", "<p>same page</p>" * 10), (2, "https://b.com/fr/1#t", "<p>same page</p>" * 10), (3, None, None),
    (4, "no address", "short"), (5, "http://x.net", "short"), (6, "http://b.com/de/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: é" * 3), (7, "http://shop.net/login", ""),
]


def test_url_rules(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect() if r.rule is None or r.rule in {s.name for s in url_filter.SITES}}
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2] == ("b.com", "/fr/1", "com/fr/", "allow") and got[6][3] == "block" and got[7][2:] == (None, "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5] == ("x.net", "", None, "allow")
    assert url_filter.filter_urls(pages.filter("false")).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/a")
    rows = {int(r.metadata["page-id"]): r for r in warc.captures(warc.read_records(spark, f"{scratch}/a")).collect()}
    assert {i: r.type for i, r in rows.items()} == {1: "response", 2: "revisit", **dict.fromkeys(range(3, 8), "response")}
    assert rows[2].metadata["refers-to-page"] == "1" and rows[2].refers_to == rows[1].record_id
    for i, _, html in PAGES:
        assert rows[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert i == 2 or bytes(rows[i].payload).decode() == (html or "")


def test_captures_read_the_archives_once(spark, scratch):
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch}/once")
    plan = warc.captures(warc.read_records(spark, f"{scratch}/once"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_other_archives(spark, scratch):
    """An archive of version 1.0, made up for the test, with a field that repeats."""
    def record(kind, name, body, *more):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(body)}"]
        return "WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n" + body + "\r\n\r\n"

    http = "Content-Type: application/http;msgtype=response"
    text = record("warcinfo", "i", "software: x") + "".join(record("response", f"r{i}", f"HTTP/1.1 200 OK\r\n\r\nWARC/1.{i}", http) for i in range(3))
    text += record("metadata", "m", "outlink: a b\r\noutlink: http://c\r\nvia: d\r\nempty:\r\n", "WARC-Concurrent-To: <r1>")
    os.makedirs(f"{scratch}/w")
    with open(f"{scratch}/w/one.warc", "w", newline="") as f:
        f.write(text)
    records = warc.read_records(spark, f"{scratch}/w")
    assert sorted(r.type for r in records.collect()) == ["metadata", "response", "response", "response", "warcinfo"]
    found = {r.record_id: r for r in warc.captures(records).collect()}
    assert {i: bytes(r.payload) for i, r in found.items()} == {f"<r{i}>": f"WARC/1.{i}".encode() for i in range(3)}
    assert found["<r1>"].metadata == {"outlink": "a b\nhttp://c", "via": "d", "empty": ""} and found["<r0>"].metadata is None
    with open(f"{scratch}/w/one.warc", "a", newline="") as f:
        f.write("what is this?")
    with pytest.raises(Exception, match="followed by data"):
        warc.read_records(spark, f"{scratch}/w").collect()


def test_repeated_and_no_pages(spark, scratch):
    pages = spark.createDataFrame([PAGES[0], PAGES[0]], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/twice")
    rows = warc.captures(warc.read_records(spark, f"{scratch}/twice")).collect()
    assert [(r.type, r.metadata["page-id"]) for r in rows] == [("response", "1")] * 2
    warc.write_archives(pages.filter("false"), f"{scratch}/none")
    assert warc.captures(warc.read_records(spark, f"{scratch}/none")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts: those with one of two marked words are labelled toxic."""
    texts = [(i, f"plain talk number{i % 9} " + ("vileword" if i % 5 == 0 else "otherword" if i % 5 == 1 and i % 2 else "kind")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2, int("vile" in t or "other" in t)) for i, t in texts if i < 250], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.toxic_documents(docs, labels).collect()}
    assert len(got) == 401 and all(got[i] == ("vile" in t or "other" in t) for i, t in texts)
    assert not toxicity.toxic_documents(docs, labels.filter("false")).filter("toxic").count()


def test_toxicity_knows_a_word_in_endings_it_has_not_seen(spark):
    """Made-up texts: every fifth has a marked stem, each time with another ending."""
    texts = [(i, f"plain talk number{i % 9} " + (f"vile{i:x}" if i % 5 == 0 else f"kind{i:x}")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2, int("vile" in t)) for i, t in texts if i < 250], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.toxic_documents(docs, labels).collect()}
    assert all(got[i] == ("vile" in t) for i, t in texts)


def test_filtering_steps_keep_columns_and_clean_documents(docs, texts, none):
    exact = stages.without_exact_copies(docs)
    near = stages.without_near_duplicates(exact)
    cut = stages.without_repeated_passages(exact)
    assert exact.columns == near.columns == cut.columns == docs.columns
    assert sorted(r.doc_id for r in exact.collect()) == [3, 4, 6, 7, 9, 10, 11, 12, 13, 14, 15]
    left = {r.doc_id: r.text for r in cut.collect()}
    assert {3, 6, 7, 9, 10, 13, 14, 15} <= set(left) and "known passage" in left[10] and len(left[11]) < 120
    assert stages.without_repeated_passages(none).count() == 0
