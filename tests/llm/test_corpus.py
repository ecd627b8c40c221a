"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, keys and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripwx.llm import bpe, decontamination, language, line_dedup, main_text, neighbours, secret_scan, sharding, simhash, toxicity
from tripwx.llm.components import components

TEXT = "doc_id long, text string"
ODD = [None, "", " \n\t\n", "é" * 5, "x" * 30_000, "\U0001f600 ok", "a\r\nb\x0bc"]


def texts(spark, rows, schema=TEXT):
    return spark.createDataFrame(list(enumerate(rows)), schema)


def invented(seed: int, n: int, size: int = 40) -> list[str]:
    rng = random.Random(seed)
    part = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(1, 7)))
    return [" ".join(part() for _ in range(rng.randint(1, size))) for _ in range(n)]


def test_bpe_matches_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    spec = bpe.vocabulary()
    library = tokenizers.Tokenizer.from_str(spec)
    rows = [*ODD, *invented(1, 60), "<|endoftext|>x <|endoftext|>", "aaaaaaa   bbbb  ", "it's 12,5%!?", "l" * 60]
    df = texts(spark, rows).withColumn("ids", F.lit("clash")).withColumn("got", bpe.token_ids(F.col("text"), spec))
    found = df.withColumn("back", bpe.text_of(F.col("got"), spec)).orderBy("doc_id").collect()
    for row, text in zip(found, rows, strict=True):
        assert row["got"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["back"] == (text or "")


def test_every_vocabulary_token_encodes_to_itself():
    encoder = bpe.Encoder(bpe.vocabulary())
    assert len(encoder.proposed) == len(encoder.ids)


def expected_lines(rows: dict[int, str | None]) -> dict[int, str]:
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders: dict[str, set[int]] = {}
    for doc, text in rows.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    gone = lambda doc, k: len(k) >= 20 and len(holders[k]) >= 3 and doc != max(holders[k])
    return {d: "\n".join(x for x in (t or "").split("\n") if not gone(d, key(x))) for d, t in rows.items()}


def test_repeated_lines_and_their_reversal(spark):
    common, other = "This line stands in several texts.", "ÄÖ another line of some length"
    rows = {k: t for k, t in enumerate([*ODD, f"{common}\nshort\n{common}", f"own\n  {common.upper()}\t", common, f"{other}\n{common}", other, other])}
    later = {50: f"{other}\nnew", 51: f"{common}\n{other}"}
    frame = lambda r: spark.createDataFrame(list(r.items()), TEXT).withColumn("n_lines", F.lit("clash"))

    def check(index, present):
        cleaned = line_dedup.drop_repeated_lines(frame(present), index).collect()
        assert {r["doc_id"]: r["text"] for r in cleaned} == expected_lines(present)
        for row in cleaned:
            assert row["n_lines"] == (present[row["doc_id"]] or "").count("\n") + 1

    first = line_dedup.LineIndex.of(frame(rows))
    check(first, rows)
    both = first.insert(frame(later))
    check(both, rows | later)
    check(both.delete(frame(later).select("doc_id")), rows)


def test_lines_of_an_empty_table(spark):
    empty = texts(spark, [])
    assert line_dedup.drop_repeated_lines(empty, line_dedup.LineIndex.of(empty)).count() == 0


def test_cuckoo_filter_forgets_deleted_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 6000, np.uint64)
    own = line_dedup.CuckooFilter(len(keys))
    assert own.insert(keys) and own.maybe(keys).all()
    own.delete(keys[:3000])
    assert own.maybe(keys[3000:]).all() and own.maybe(keys[:3000]).mean() < 0.01


def test_secrets_and_the_blob_ledger(spark):
    # Made-up credentials.
    rows = [*ODD, "Password = 'abcdefg' token:abc", "token=token = abcdefgh", "AKIA" + "Q7" * 9, "\U0001f600 " + "0f" * 13 + " api_key: zz=12345", "AKIASHORT", "0f" * 13]
    patterns = [(r.kind, re.compile(r.pattern if r.kind != "hex" else "[0-9a-f]+"), r.group, r.least) for r in secret_scan.RULES]
    df = texts(spark, rows * 2)
    found, ledger = secret_scan.findings(df, ["doc_id"], "text")
    for row in found.collect():
        text = (rows * 2)[row["doc_id"]] or ""
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, p, group, least) in enumerate(patterns) for m in p.finditer(text) if len(m[group]) >= least)
        assert [tuple(s) for s in row["spans"]] == want
    assert ledger.count() == len({r or "" for r in rows})
    more = texts(spark, [*rows, "new blob"])
    assert secret_scan.scan_unseen(more, ["doc_id"], "text", ledger).count() == 1


def test_many_secrets_in_one_text(spark):
    # Made-up credentials, so many that time must not grow with the square of their number.
    part = "token=abcdef "
    found, _ = secret_scan.findings(texts(spark, [part * 200_000, None]), ["doc_id"], "text")
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert spans[1] == [] and len(spans[0]) == 200_000
    assert all(tuple(s) == (k * len(part), 0, k * len(part) + 12, "assign") for k, s in enumerate(spans[0]))


def test_null_and_repeated_keys(spark):
    # A made-up credential.
    secret, other = "token = abcdefgh", "some other words"
    rows = [(1, secret), (1, secret), (1, other), (None, "token = zzzzzzzz"), (None, secret), (2, other)]
    df = spark.createDataFrame(rows, TEXT)
    found, ledger = secret_scan.findings(df, ["doc_id"], "text")
    assert sorted(len(r["spans"]) for r in found.collect()) == [0, 0, 1, 1, 1, 1]
    assert ledger.count() == 3
    kept = simhash.keep_first(spark.createDataFrame([(3, secret), (3, secret), (4, secret), (None, other), (None, other), (5, "apart from those")], TEXT))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 3, 5]
    pages = spark.createDataFrame([(k, None, f"<p>page {t}") for k, t in ((1, "a"), (1, "b"), (None, "c"))], "page_id long, url string, html string")
    assert sorted((r["page_id"] or 0, r["text"]) for r in main_text.main_text(pages).collect()) == [(0, "page c"), (1, "page a"), (1, "page b")]


def test_language_of_held_out_texts(spark):
    words = {"aa": ["the", "and", "with", "from", "that"], "bb": ["der", "und", "mit", "nicht", "dass"], "cc": ["les", "dans", "avec", "pour", "elle"]}
    rng = random.Random(5)
    make = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", ",", "."]) for _ in range(30))
    train = spark.createDataFrame([(k, make(lang), lang) for k, lang in enumerate(list(words) * 20)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    learnt = language.learn(train)
    assert set(learnt) == set(words)
    held = [(k, make(lang), lang) for k, lang in enumerate(list(words) * 5)]
    got = spark.createDataFrame(held, "doc_id long, text string, lang string").withColumn("guess", language.identify(F.col("text"), learnt))
    assert all(r["guess"]["lang"] == r["lang"] and not r["guess"]["rejected"] for r in got.collect())
    odd = texts(spark, [None, "", "12 !?", "½ ②"]).select(language.identify(F.col("text"), learnt).alias("guess")).collect()
    assert all(r["guess"]["lang"] == "und" and r["guess"]["rejected"] for r in odd)


def test_toxicity_of_held_out_texts():
    plain = invented(9, 600)
    rng = random.Random(4)
    # Invented insults with varying endings.
    toxic = [" ".join(rng.sample([*t.split(), "grumpf" + rng.choice("aeiou"), "zwockl" + rng.choice("aeiou")], k=len(t.split()) + 2)) for t in plain[::2]]
    rows = [(t, 0) for t in plain[1::2]] + [(t, 1) for t in toxic]
    rng.shuffle(rows)
    model = toxicity.fit([r[0] for r in rows[:450]], [r[1] for r in rows[:450]], ["xx"] * 450)
    scores = model.scores([r[0] for r in rows[450:]], model.tables())
    right = (scores >= toxicity.THRESHOLD) == np.array([r[1] == 1 for r in rows[450:]])
    assert right.mean() > 0.95
    assert (model.scores(ODD, model.tables()) < toxicity.THRESHOLD).all()


def test_toxicity_without_labels_of_both_classes():
    for rows, flagged in (([], False), ([("a b", 0)], False), ([("a b", 1)], True)):
        model = toxicity.fit([r[0] for r in rows], [r[1] for r in rows], [None] * len(rows))
        assert (model.scores(["some text", None], model.tables()) >= toxicity.THRESHOLD).tolist() == [flagged] * 2


def test_near_duplicates_by_brute_force(spark):
    base = invented(2, 40, 120)
    rows = [*ODD, None, *base, *(t + " end" for t in base), *base[:5]]
    prints = []
    for text in rows:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in range(len(rows)):
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
        if group == (group := list(group)):
            break
    got = {r["doc_id"]: r for r in simhash.near_duplicates(texts(spark, rows)).collect()}
    assert [got[k]["fingerprint"] % (1 << 64) for k in range(len(rows))] == prints
    assert [got[k]["component_id"] for k in range(len(rows))] == group
    assert simhash.keep_first(texts(spark, rows)).count() == len(set(group))


def test_links_inside_large_shards_match_all_pairs():
    rng = np.random.default_rng(8)
    seeds = rng.integers(0, 1 << 63, 900, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (900, 2)).astype(np.uint64)
    points = np.concatenate([seeds, seeds ^ flips[:, 0], seeds ^ flips[:, 0] ^ flips[:, 1]])
    labels = simhash.link_within(points, np.ones(len(points), bool), 3)
    assert (labels == np.tile(np.arange(900), 3)).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 160)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 160)}


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(600, 16)).round(2)
    rows = [(k, v.tolist()) for k, v in enumerate(points)] + [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=10).toPandas()
    assert sorted(set(got["query_id"])) == list(range(0, 600, 20))
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = points @ points[query]
        assert np.allclose(own.sort_values("rank")["score"], scores[own.sort_values("rank")["vec_id"]])
        best = sorted((k for k in range(600) if k != query), key=lambda k: (-scores[k], k))[:10]
        hits += len(set(best) & set(own["vec_id"]))
    assert hits / len(got) >= 0.9


def test_neighbours_among_many_equal_vectors(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(1200, 16)).round(2)
    points[rng.permutation(1200)[:400]] = points[5]
    got = neighbours.nearest(spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>"), k=10).toPandas()
    hits = {True: [], False: []}
    for query in range(0, 1200, 20):
        _, group = np.unique(points, axis=0, return_inverse=True)
        scores = np.unique(points, axis=0) @ points[query]
        best = sorted((k for k in range(1200) if k != query), key=lambda k: (-scores[group[k]], k))[:10]
        own = got[got["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        hits[bool((points[query] == points[5]).all())].append(len(set(best) & set(own["vec_id"])) / 10)
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9


def test_queries_meet_a_block_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 100)
    ranked = spark.range(2000).selectExpr("0 as curve", "id as _rank", "id as seat", "id", "id % 2 = 0 as asked", "array(1D) as vector")
    met = neighbours._meetings(ranked, 10).toPandas()
    groups = met.groupby(["curve", "block", "part"])["asked"].agg(["sum", "size"])
    assert groups["sum"].max() <= 150 and (groups["size"] - groups["sum"] == 50).all()
    assert met[met["asked"]].groupby("seat")["block"].nunique().between(5, 9).all()


@pytest.mark.parametrize("size", [2, 9, 21])
def test_neighbours_in_small_tables(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 8))
    got = neighbours.nearest(spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")).collect()
    for query in range(0, size, 20):
        scores = points @ points[query]
        best = sorted((k for k in range(size) if k != query), key=lambda k: -scores[k])
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_benchmark_passages_by_brute_force(spark, monkeypatch):
    items = [(k, t) for k, t in enumerate([*invented(3, 12, 30), "only four words here", None, "", "-- !"])]
    rng = random.Random(7)
    rows = [*ODD]
    for text in invented(4, 40):
        words = (items[rng.randrange(13)][1] or "").split()
        at = rng.randrange(len(words))
        rows.append(text.upper() + " | " + " ".join(words[at : at + rng.randint(3, 25)]).title() + ", " + text)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda text: word.findall((text or "").encode().lower().decode())
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        own = cut(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.AUTOMATON_WORDS, 40):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        for row in decontamination.match(texts(spark, rows), benchmark).collect():
            own, hit, found = cut(rows[row["doc_id"]]), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(own) - size + 1):
                    if names := windows.get(tuple(own[k : k + size])):
                        hit |= set(range(k, k + size))
                        found |= names
            spans = row["match"]["spans"]
            assert {k for a, b in zip(spans[::2], spans[1::2]) for k in range(a, b)} == hit
            assert set(row["match"]["items"]) == found and row["match"]["n_words"] == len(own)
    long_item = next(t for _, t in items if t and len(t.split()) > 12)
    clean, mixed = "nothing of the kind", " ".join(invented(5, 3)) + " x" * 40
    kept = decontamination.decontaminate(texts(spark, [clean, long_item, f"Some Capitals: {mixed}; {long_item.title()}!"]), benchmark).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {0: clean, 2: f"Some Capitals: {mixed}; !"}


def test_benchmarks_without_items_or_ids(spark):
    documents = texts(spark, ["one two three", None])
    schema = "item_id string, text string"
    for rows, items in (([], []), ([(None, "two")], [None]), ([("a", None)], [])):
        found = {r["doc_id"]: r["match"] for r in decontamination.match(documents, spark.createDataFrame(rows, schema)).collect()}
        assert found[0]["n_words"] == 3 and found[0]["items"] == items and found[0]["spans"] == ([1, 2] if items else [])
        assert found[1]["n_words"] == 0 and found[1]["items"] == []


def test_main_text_of_pages(spark):
    page = '<body><div>Site</div><p>Story {0} &amp; <b>mo</b>re</p><p>Part {0}</p><div>About</div></body>'
    marked = '<html><head><title>T</title></head><nav>Menu</nav><article><h1>Head</h1><p>One<br>two <script>"</p>"</script><div class="ad">Buy</div><p>three</article><footer>F'
    rows = [(k, f"http://host.example/{k:03}?q", page.format(k)) for k in range(150)]
    rows += [(200, None, None), (201, None, "<p>alone"), (202, "http://host.example/001", marked), (203, "x", "a < b and <!-- c")]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Story {k} & more Part {k}" for k in range(150))
    assert (got[200], got[201], got[202]) == ("", "alone", "Head One two three")
    assert got[203].startswith("a < b and")


def test_main_text_of_exact_copies(spark):
    page = "<div>Site</div><p>Story {}</p><div>About</div>"
    rows = [(k, f"http://host.example/{k:03}", page.format("A" if k < 90 else "B")) for k in range(92)]
    rows += [(k, f"http://copies.example/{k}", page.format("C")) for k in (200, 201)]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "Story A" if k < 90 else "Story B" for k in range(92)} | dict.fromkeys((200, 201), "Site Story C About")


def test_template_lines_inside_a_marked_article(spark):
    # The first article is never closed, so the site's closing lines fall into it.
    closing = "<div>About us<p>Imprint</div>"
    rows = [
        (1, "http://host.example/a/1", f"<article><p>Story 1<p>Quote {closing}"),
        (2, "http://host.example/a/2", f"<article><p>Story 2<p>Quote</article><div class=footer>{closing}</div>"),
        (3, "http://host.example/b/3", "<article><p>Story 3<p>Imprint</article>"),
        (4, "http://host.example/b/4", "<article><p>Story 4</article><nav>Imprint</nav>"),
    ]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Story 1 Quote", 2: "Story 2 Quote", 3: "Story 3 Imprint", 4: "Story 4"}


def test_articles_keep_elements_named_after_their_subject():
    page = (
        '<div id="site-menu">Menu</div><article><h2 id="Social_history">Past</h2><section id="related-work"><p id="search-results">Found</section>'
        '<p class="story-share data">Shares<p class="wide ad">Buy<p>One<p role="search">Find<h3>Two</h3>'
        '<ul><li class="promo">Buy<li>Three<ul><li>Four<li class="share">Send</ul><li>Five</ul><table><tr><td class="ad">Buy<td>Six</table></article>'
    )
    assert main_text.page_lines(page) == (True, ["Past", "Found", "Shares", "One", "Two", "Three", "Four", "Five", "Six"])


def test_shards_are_even_and_keep_groups_together(spark):
    hubs = [None if k % 3 == 0 else f"h{k % 40}" if k % 3 == 1 else f"own{k}" for k in range(900)]
    df = spark.createDataFrame(list(enumerate(hubs)), "doc_id long, hub string").withColumn("size", F.lit(1))
    got = sharding.balanced_shards(df, 7).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert len(got) == 900 and len(sizes) == 7 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    parted = got.dropna(subset="hub").groupby("hub")["shard"].nunique()
    assert (parted > 1).sum() <= 6
    assert sharding.balanced_shards(df.limit(0), 7).count() == 0


def test_shards_with_one_very_frequent_hub(spark):
    hubs = ["frequent" if k % 3 == 0 else f"pair{k // 6}" if k % 3 == 1 else None for k in range(12_000)]
    got = sharding.balanced_shards(spark.createDataFrame(list(enumerate(hubs)), "doc_id long, hub string"), 40).toPandas()
    assert got.groupby("shard").size().tolist() == [300] * 40
    spread = got.dropna(subset="hub").groupby("hub")["shard"].nunique()
    assert spread.pop("frequent") == 14 and (spread > 1).sum() <= 5


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    other = str.maketrans("aeioustrnl", "бвгджклмно")
    rows = [(k, t.translate(other) if k % 2 else t, "bb" if k % 2 else "aa", "s", len(t)) for k, t in enumerate(invented(11, 40, 60))]
    rows += [(90, rows[0][1] + " more", "aa", "s", 1), (91, None, None, None, None), (92, "", "aa", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in got.collect()}
    assert ids >= set(range(2, 40)) and not ids & {91, 92}
    empty = hashlib.sha256(b"").hexdigest()
    assert got.filter(F.col("ids_sha256") == empty).count() == 0


def test_pipeline_without_languages_keeps_all_documents(spark):
    import corpus_pipeline

    rows = [(k, t, None, None, 0) for k, t in enumerate([*ODD, *invented(12, 20)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.identify_language(spark, documents, "").count() == len(rows)


@pytest.mark.parametrize("extra", [[], ["match", "n_lines", "component_id", "_guess", "fingerprint", "a.b"]])
def test_pipeline_stages_keep_all_columns(spark, tmp_path, extra):
    import corpus_pipeline

    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = ["doc_id", *extra, "text"]
    rows = [(k, *(f"{c}{k}" for c in extra), t) for k, t in enumerate(invented(13, 12, 60))]
    docs = spark.createDataFrame(rows, columns)
    if extra:
        docs = docs.withColumn("lang", F.lit("aa"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert sorted(tuple(r)[: len(columns)] for r in got.collect()) == rows


@pytest.mark.parametrize("first", [[1.0], [1.0] * 9])
def test_one_vector_of_another_length_takes_no_part(spark, first):
    rng = np.random.default_rng(7)
    rows = [(0, first)] + [(k, v) for k, v in enumerate(rng.normal(size=(60, 4)).tolist(), 20)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5).toPandas()
    assert sorted(set(got["query_id"])) == [20, 40, 60] and len(got) == 15 and 0 not in set(got["vec_id"])


def test_repeated_rows_are_one_document(spark, monkeypatch):
    """A line in two documents stays, however often one of them is repeated; small filters are dealt anew as lines are added."""
    monkeypatch.setattr(line_dedup, "SHARDS", 1)
    monkeypatch.setattr(line_dedup, "FILTER_KEYS", 3)
    shared = "This line stands in two documents."
    common = [f"Line number {k} of a licence that many documents hold." for k in range(20)]
    rows = [(1, shared), (1, shared), (2, shared), *((k, "\n".join(common[:4])) for k in (3, 4, 5))]
    index = line_dedup.LineIndex.of(spark.createDataFrame(rows, TEXT))
    more = [(k, "\n".join(common)) for k in (6, 7, 8)]
    grown = index.insert(spark.createDataFrame(more, TEXT))
    assert (index.shards, grown.shards) == (2, 7)
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows + more, TEXT), grown).collect()}
    assert cleaned[1] == cleaned[2] == shared
    assert [cleaned[k] for k in (3, 6, 7)] == [""] * 3 and cleaned[8] == "\n".join(common)
