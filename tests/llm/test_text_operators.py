"""Main text, decontamination, near duplicates, tokens and URLs against plain versions, libraries and round trips."""

import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import tokenizers
import zstandard

from courtline.llm import byte_bpe, decontaminate, main_text, order_minhash, token_counts, token_files, url_filter
from courtline.llm.words import WordNumbers, shingles


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<!doctype html><title>T</title><body class="page"><div class="site-header">Home, News, More</div><nav><p>Menu, of, many, words</nav>
      <div id=layout><div class="post"><h1>A &amp; B</h1><p>First,  long\n text<br>goes <b>on</b>here.<p>Second &eacute;<script>var a = "</p>";</script>
      <div class="ad-box"><p>Buy, buy, buy, buy, now</div><p>Third</div><section id="comments"><p>I, too, think, that, this, is, so</section></div><form>Name <input></form><footer>End</footer>"""
    assert main_text.main_text(page) == "A & B\n\nFirst, long text goes onhere.\n\nSecond é\n\nThird"
    rows = [(1, page), (2, None), (3, ""), (4, "just text"), (5, "<p>" * 3000 + "deep, text"), (6, "<div " + "x" * 50), (7, "<nav>only a menu</nav>")]
    found = {r.id: r for r in main_text.with_main_text(spark.createDataFrame(rows, "id long, html string")).collect()}
    assert [found[i].text for i in range(2, 8)] == ["", "", "just text", "deep, text", "", ""]
    assert found[1].n_chars == len(main_text.main_text(page))
    with pytest.raises(ValueError):
        main_text.with_main_text(spark.createDataFrame([(1, "", "")], "id long, html string, text string"))


def test_main_text_keeps_short_sections_of_pages_without_article():
    long = "".join(f"<p>Paragraph {i}, which is long, has commas, and goes on {'and on ' * 30}</p>" for i in range(10))
    menu = "<section>" + "<p><a href=x>Another page of the site</a></p>" * 3 + "</section>"
    page = f"<body><div><section>{long}</section><section><div><p>One short paragraph.</p></div></section>{menu}</div>"
    found = main_text.main_text(page).split("\n\n")
    assert len(found) == 11 and found[-1] == "One short paragraph."


def test_main_text_reaches_all_prose_of_pages_without_article():
    def wrapped(name, n):
        return f"<div><div>{''.join(f'<p>{name} {i}, which is long, has commas, {"and goes on " * 20}</p>' for i in range(n))}</div></div>"

    for outer in ("main", "div"):
        page = f"<body><div class=menu><p>Home</p></div><{outer}>{wrapped('a', 6)}<div>Loose words.</div>{wrapped('b', 4)}</{outer}><footer>End</footer>"
        assert [block[:3] for block in main_text.main_text(page).split("\n\n")] == [f"a {i}" for i in range(6)] + [f"b {i}" for i in range(4)]


def test_main_text_keeps_headings_and_sections_with_telling_ids():
    page = """<article><h2 id="related-work">Related work</h2><p title=Bob's>First.</p><section id="related-work"><p>It's second.</p></section>
      <h3 id=comments>Comments</h3><div id="sidebar"><p>Not this.</p></div><p title='a > b'>Third.</p></article>"""
    assert main_text.main_text(page).split("\n\n") == ["Related work", "First.", "It's second.", "Comments", "Third."]


def runs(text):
    return set(shingles(WordNumbers().of(text)).tolist())


def test_benchmark_search_equals_brute_force(spark, data_root, documents):
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    items = {r.item_id: runs(r.text) for r in benchmark.collect()}
    texts = {r.doc_id: runs(r.text) for r in documents.collect()}
    expected = {(d, i) for d, held in texts.items() for i, item in items.items() if len(held & item) >= 0.8 * len(item)}
    found = decontaminate.benchmark_matches(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected
    clean = decontaminate.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == len(texts) - len({d for d, _ in expected})


def test_benchmark_search_of_odd_rows(spark):
    item = " ".join(f"q{i}" for i in range(100)) + "\nthe answer is here now"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, "a b c d e f g"), (4, "")], "item_id long, text string")
    filler = " ".join(f"w{i % 977}" for i in range(300_000))
    docs = spark.createDataFrame([(1, filler + " " + item.upper() + " " + filler), (2, None), (3, ""), (4, "too short"), (5, item[:150])], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.answer_overlap) for r in decontaminate.benchmark_matches(docs, items).collect()] == [(1, 1, 1.0)]
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_they_stand(spark):
    items = [(1, "Who wrote Hamlet?\nShakespeare"), (None, "法国的首都是什么？"), (3, "Yes"), (4, "one two three four five six seven")]
    texts = ["So: who wrote HAMLET? Shakespeare!", "Who wrote Hamlet? Not Shakespeare. Yes", "问题：法国的首都是什么？巴黎。", "", None, "法国的首都是巴黎"]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.overlap, r.answer_overlap) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert found == {(0, 1, 1.0, 1.0), (2, None, 1.0, 0.0)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items.where("item_id <= 3 or item_id is null")).collect()) == [1, 3, 4, 5]


def test_benchmark_search_finds_a_question_without_its_answer(spark):
    rows = []
    for i, (asked, answered) in enumerate([(12, 30), (60, 40), (30, 200), (100, 5)]):
        rows.append((i, " ".join(f"q{i}.{k}" for k in range(asked)), " ".join(f"a{i}.{k}" for k in range(answered))))
    items = spark.createDataFrame([(i, f"{q}\n{a}") for i, q, a in rows], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"some words before {q} and some after") for i, q, _ in rows] + [(9, rows[1][2])], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found) == [(i, i, 1.0, 0.0) for i in range(4)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [9]


def edited(words, edits, seed):
    chosen, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[chosen.randrange(len(out))] = f"new{chosen.random()}"
    return " ".join(out)


def test_near_duplicates_equal_components_of_brute_force_links(spark, documents):
    base = [f"b{i}" for i in range(400)]
    many = [(10_000 + i, edited(base, 4, i)) for i in range(300)] + [(20_000, " ".join(base)), (20_001, None), (20_002, ""), (20_003, "..."), (20_004, "one"), (20_005, "One!")]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(many, "doc_id long, text string"))
    words = {r.doc_id: WordNumbers().of(r.text) for r in docs.collect()}
    ids, held = zip(*[(i, shingles(w)) for i, w in words.items()], strict=True)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_run = {}
    for i, runs_ in zip(ids, held, strict=True):
        for run in runs_.tolist():
            by_run.setdefault(run, []).append(i)
    seen = set()
    for group in by_run.values():
        for other in group[1:]:
            pairs = {(group[0], other)} | {(a, other) for a in group[:12] if a != other}
            for a, b in pairs - seen:
                seen.add((a, b))
                if order_minhash.similarity(words[a], words[b]) >= 0.8:
                    parent[max(root(a), root(b))] = min(root(a), root(b))
    found = {r.doc_id: r.group_id for r in order_minhash.near_duplicate_groups(docs).collect()}
    assert found == {i: root(i) for i in ids}


def test_near_duplicates_that_share_one_value_of_their_sketches(spark):
    texts, base = [], " ".join(f"c{i}" for i in range(300))
    held = WordNumbers().of
    for seed in range(20_000):
        other = edited(base.split(), 20, seed)
        shared = (order_minhash.sketch(WordNumbers().of(base)) == order_minhash.sketch(WordNumbers().of(other))).sum()
        if 1 <= shared <= 2 and order_minhash.similarity(held(base), held(other)) >= 0.8:
            texts = [(1, base), (2, other)]
            break
    assert texts
    assert {r.group_id for r in order_minhash.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()} == {1}


@pytest.mark.parametrize("full", [False, True])
def test_texts_that_share_only_a_very_frequent_word_are_no_candidates(spark, full):
    texts = ["the " * 300 + " ".join(f"w{i}x{n}" for n in range(300)) for i in range(8)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bucket = docs.selectExpr("0 AS k", "7L AS value", "doc_id", "8L AS size", "doc_id AS turn", "doc_id AS group")
    if full:
        found = order_minhash.candidate_pairs(bucket, order_minhash.fine_counts(docs, "doc_id", "text"), None)
    else:
        found = order_minhash.candidate_pairs(bucket, order_minhash.sketches(docs, "doc_id", "text").select("doc_id", "counts"))
    assert found.count() == 0


@pytest.mark.parametrize("small", [4, 2048])
def test_near_duplicates_inside_families_of_versions(spark, small, monkeypatch):
    monkeypatch.setattr(order_minhash, "SMALL", small)
    chosen, versions = random.Random(5), [[f"v{i}" for i in range(300)]]
    for i in range(1, 600):  # each edited from an earlier one
        versions.append(edited(chosen.choice(versions), 4, i).split())
    template = [f"t{i}" for i in range(300)]
    for i in range(0, 600, 2):  # pairs of near copies that share most of their text with all the others
        own = template + [f"o{i}.{j}" for j in range(100)]
        versions += [own, edited(own, 5, i).split()]
    texts = [" ".join(v) for v in versions]
    held = [WordNumbers().of(t) for t in texts]
    found = {r.doc_id: r.group_id for r in order_minhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {found[i] for i in range(600)} == {0}
    near = [i for i in range(600, 1200, 2) if order_minhash.similarity(held[i], held[i + 1]) >= 0.8]
    assert len(near) > 250 and all(found[i] == found[i + 1] for i in near)
    assert len({found[i] for i in near}) == len(near)


def test_near_copies_are_found_whatever_their_share_of_changed_words(spark, documents):
    texts = [r.text for r in documents.where("length(text) > 600").orderBy("doc_id").limit(150).collect()]
    for percent in (1, 3, 5):
        rows = [(2 * i, t) for i, t in enumerate(texts)]
        rows += [(2 * i + 1, edited(t.split(), len(t.split()) * percent // 100, i)) for i, t in enumerate(texts)]
        found = {r.doc_id: r.group_id for r in order_minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert np.mean([found[2 * i] == found[2 * i + 1] for i in range(len(texts))]) >= 0.95, percent


def test_rows_that_share_an_id_are_grouped_by_their_own_text(spark):
    one, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, one, "x"), (1, other, "y"), (2, one + " more", "z"), (3, other, "u"), (3, None, "v"), (None, one, "w"), (None, one, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = [(r.doc_id, r.group_id) for r in order_minhash.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, 1), (2, 1), (3, 1), (3, 3), (None, None), (None, None)], key=str)
    kept = order_minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.id for r in kept.collect()) == ["v", "w", "w", "x", "y"]


def test_alignment_counts_runs_in_order():
    a = np.arange(100, dtype=np.uint64)
    moved = np.concatenate([a[50:], a[:50]])
    assert order_minhash.aligned(a, np.delete(a, [3, 70]), 80) == 98
    assert order_minhash.aligned(a, moved, 10) == 50
    swapped = a.copy()
    swapped[[10, 11, 40, 41]] = swapped[[11, 10, 41, 40]]
    assert order_minhash.aligned(a, swapped, 80) == 98


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_library_and_decodes_to_the_text(spark, documents, ranks):
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    mixed = "".join(pick.choice(["word", " ", "  ", "\n", " \n ", "'re", "'", "9", "é", "日本", "!!", "\t", "😀", "<|endoftext|>"]) for _ in range(90_000))
    odd = [(10_001, None), (10_002, ""), (10_003, mixed), (10_003, mixed), (None, mixed[5:]), (10_005, "x" * 3000 + " y " * 40_000), (10_006, "z " * 30_000 + "ab" * 1500 + " z" * 30_000), (10_007, " " * 70_000)]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string"))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, len(r[1])))
    found = order((r.doc_id, r.ids, bytes(r.decoded)) for r in byte_bpe.encode_and_decode(docs, ranks).collect())
    assert found == order((r.doc_id, plain.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())


def test_byte_bpe_keeps_long_texts_with_null_ids_apart(spark, ranks):
    text = "word and " * 9000
    rows = [(1, text), (None, "1 " + text), (None, "false 1 1 " + text)]
    found = byte_bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string"), ranks).collect()
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in found} == set(rows) and len(found) == 3


def test_token_files_round_trip(spark, documents, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    plain = tokenizers.Tokenizer.from_str(model)
    plain.encode_special_tokens = True
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame([(-5, None), (-4, ""), (10_000, "<|endoftext|>")], "doc_id long, text string"))
    start, expected = 0, []
    for row in sorted(docs.collect()):
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_round_trip(docs, model).collect())) == expected
    assert token_files.token_file_round_trip(docs.limit(0), model).count() == 0


def test_ids_of_pieces_equal_those_of_whole_texts(tokenizer_dir, documents, monkeypatch):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        ids = token_files.PieceIds(file.read())
    assert ids.byte_level
    monkeypatch.setattr(token_files, "MOST_CACHED", 5000)
    parts = [*" \n\t\r\xa0\x1c\x85\u3000\0aé中7²!?.«…_'😀\u0301", "Bc", "'s", "it's", "I'LL", "ñandú", "<|endoftext|>", "$$$", ",#", "-", "_"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(20_000)] + [r.text or "" for r in documents.collect()]
    for text in texts:
        assert ids.of(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_tasks_share_the_pieces_that_a_worker_has_encoded(tokenizer_dir, monkeypatch):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        shared = {"tokenizer": file.read()}
    ids = token_files.lasting_piece_ids(shared)
    assert token_files.lasting_piece_ids(shared) is ids
    monkeypatch.setattr(token_files, "MOST_CACHED", 3)
    first = ids.of("one")
    ids.of("two three four")
    assert "one" not in ids and ids.older["one"] == first  # displaced, but not forgotten
    monkeypatch.setattr(ids, "tokenize", None)
    assert ids.of("one") == first


def test_token_file_reads_one_document_and_notices_damage():
    import pyarrow as pa

    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for doc_id, n in ((3, 5), (4, 0), (None, 7)):
        writer.add(doc_id, np.arange(n, dtype="<u4").tobytes())
    writer.finish()
    data = out.getvalue()
    read = token_files.TokenFile(pa.BufferReader(data))
    assert read.documents() == [3, 4, None] and read.ids(2).tolist() == list(range(7)) and not len(read.ids(1))
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4").tolist() == [*range(5), *range(7)]
    read.checks = read.checks + 1
    with pytest.raises(ValueError):
        read.ids(0)


def test_token_counts_equal_library(documents, tokenizer_dir):
    """With the real vocabulary, and with a small one that makes ties and unknown characters common."""
    scores, to_bytes = token_counts.read_pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    small = {"▁": -2.0, "a": -3.0, "ab": -5.0, "b": -2.0, "cd": -50.0, "▁a": -5.0, "bcd": -9.0, "dd": -4.0}
    pick = random.Random(1)
    texts = ["".join(pick.choice("aabbccdd é") for _ in range(pick.randrange(12))) for _ in range(2000)]
    for vocabulary, as_bytes, cases in ((scores, to_bytes, [r.text for r in documents.limit(200).collect()] + ["", " ", " a  b", "日本 \n\n"]), (small, False, texts)):
        low = min(vocabulary.values())
        entries = [("<unk>", 0.0), *vocabulary.items(), *((f"<0x{i:02X}>", low) for i in range(256 * as_bytes))]
        if not as_bytes:
            entries[0] = ("<unk>", low)
        library = tokenizers.Tokenizer(tokenizers.models.Unigram(entries, 0, as_bytes))
        library.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
        counter = token_counts.PieceCounter(vocabulary, as_bytes)
        assert [counter.of(t) for t in cases] == [len(library.encode(t).ids) for t in cases]
    assert counter.of(None) == 0


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {
        "https://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://b.net/de": ("b.net", "/de", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"), "http://www.bad.org/x": ("www.bad.org", "/x", None, "block"), "http://notbad.org/x": ("notbad.org", "/x", None, "allow"),
        "http://ok.org/worse#a://b": ("ok.org", "/worse", None, "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://?a": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    blocklist = spark.createDataFrame([("bad.org",), ("ok.org/worse",), (None,), ("bad.org",)], "entry string")
    found = url_filter.judged_urls(pages, rules, blocklist).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_filter.judged_urls(pages, {}, blocklist.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_digest_array_confirms_texts(monkeypatch):
    monkeypatch.setattr(url_filter, "digest", lambda text: len(text))  # every text of one length collides
    listed = url_filter.DigestArray(url_filter.digest_array(["aa", "bb", "cccc"]))
    assert listed.holds(["bb", "ab", "cccc", "x", "aa", "ccccc"]).tolist() == [True, False, True, False, True, False]
