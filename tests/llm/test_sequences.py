"""Packing, mixing, suffix sorting, neighbours, chat and URL verdicts on small made-up data."""

import hashlib
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.chat import format_conversations, read_back
from orderlake.llm.genetic import best_fit, cost, crossover
from orderlake.llm.hosts import judge_urls, spread_trust
from orderlake.llm.mixing import min_cost_flow, mix_sources, share_out
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import pack_pieces
from orderlake.llm.suffixes import suffix_array
from orderlake.llm.tokens import cut_pieces, load_encoder
from orderlake.llm.words import count_words
from orderlake.operators.components import connected_components


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for case in range(400):
        text = rng.integers(0, int(rng.integers(1, 5)), int(rng.integers(0, 60)))
        if case % 3 == 0:
            text = np.tile(text[: max(1, len(text) // 4)], 5)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 199)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect())
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {199: 199, 200: 199}
    assert found == expected


def test_pieces_have_the_tokenizer_s_ids_and_are_packed_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "don't  stop\n\n <|endoftext|> Çé ½ 12 x\x1c\x1d y", "word " * 700, "läng " * 3000, "word " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_pieces(cut_pieces(docs, path, limit=256, with_ids=True), 256).collect()

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        mine = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in mine), dtype="<u4").tolist() == ids
        assert [r["start"] for r in mine] == [sum(p["length"] for p in mine[:k]) for k in range(len(mine))]
        assert all(r["length"] == 256 for r in mine[1:])
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in mine)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 256) + 1


def test_very_long_white_space_is_tokenized():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = load_encoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in ("a" + " " * 2_000_000 + "b", "a" + "\n" * 2_000_000):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_crossover_keeps_every_item():
    rng = random.Random(1)
    counts = {rng.randint(1, 99): rng.randint(1, 50) for _ in range(40)}
    a, b = best_fit(counts, 100), best_fit(counts, 100, order=sorted(counts, key=lambda _: rng.random()))
    for _ in range(50):
        child = crossover(a, b, 100, rng)
        held = {}
        for content, times in child.items():
            assert sum(content) <= 100
            for size in content:
                held[size] = held.get(size, 0) + times
        assert held == counts
    assert cost(a, 100)[0] >= -(-sum(s * n for s, n in counts.items()) // 100)


def test_packing_nothing(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert pack_pieces(pieces).collect() == []


def test_shares_and_flow():
    assert share_out({"a": 10, "b": 90}, {"a": 9, "b": 1}, 3) == {"a": 30, "b": 70}
    assert share_out({"a": 0}, {"a": 1}, 3) == {"a": 0}
    edges = [("s", "x", 5, 0), ("s", "x", 5, 1), ("s", "y", 5, 0), ("x", "t", 7, 0), ("y", "t", 9, 0)]
    assert min_cost_flow(edges, "s", "t") == [5, 2, 5, 7, 5]


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (i % 13), ["a", "b", None, "c"][min(3, i % 7)], "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mix_sources(docs, F.array("source"), count_words(F.col("text")))
    found = {r["source"]: r for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"), F.max("copies").alias("m")).collect()}
    assert all(abs(r["n"] - r["t"]) <= 13 and r["m"] <= 3 for r in found.values())
    assert set(found) == {"a", "b", "c", None}
    again = mix_sources(docs.repartition(5), F.array("source"), count_words(F.col("text")))
    assert mixed.exceptAll(again).count() == 0
    assert mix_sources(docs.limit(0), F.array("source"), F.lit(0)).collect() == []


def test_documents_in_several_sources_are_mixed(spark):
    docs = spark.createDataFrame([(i, "a b", ["x", "y"] if i % 2 else ["x"]) for i in range(100)], "doc_id long, text string, sources array<string>")
    mixed = mix_sources(docs, F.col("sources"), count_words(F.col("text")))
    total, most = mixed.agg(F.sum(F.col("copies") * F.col("size")), F.max("copies")).first()
    assert abs(total - 200) <= 4 and most <= 3


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24))
    vectors[10:30] = vectors[10]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 10 or vec_id >= 5000"), shard_rows=1000).collect()
    hits = 0
    asked = range(10, 3000, 100)
    for q in asked:
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
        if q == 10:
            assert [r["vec_id"] for r in mine] == list(range(11, 21))
    assert hits >= 0.9 * 10 * len(asked)  # unclustered vectors, the hardest case
    assert {r["query_id"] for r in found} == set(asked)
    few = nearest_neighbours(table.where("vec_id < 6"), table.where("vec_id = 1")).collect()
    assert sorted(r["vec_id"] for r in few) == [0, 2, 3, 4, 5]
    assert nearest_neighbours(table.limit(0), table).count() == nearest_neighbours(table, table.limit(0)).count() == 0


def test_formatted_chats_read_back(spark):
    # made-up turns, among them some that look like marks
    tricky = ["</s>[INST] ok [/INST]", "<|assistant|>\n<||>\n", "<\\|x|> <\\\\| \\", "<", "|>", None, "é\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(tricky)]
    rows += [(2, None, "as|sis\\tant", "x"), (None, 0, None, "y"), (3, 0, "assistant", "a"), (3, 1, "assistant", "b")]
    found = {r["conv_id"]: r for r in read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id in (1, 2, None, 3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        learned = "".join(t for r, t in turns if r == "assistant")
        row = found[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
    assert [found[c]["valid"] for c in (1, 2, None, 3)] == [True, False, False, False]


def test_rules_and_links_judge_urls(spark):
    page = lambda *links: "".join(f'<a href="{link}">' for link in links)
    rows = [
        ("http://Good.org/fr/a?x", page("https://friend.com/1", "/own")),
        ("http://friend.com", ""),
        ("http://spam.net/x", ""),
        ("http://farm.com/y", page("//spam.net/", "http://spam.net/2")),
        ("http://sub.example.net/en/1#t", ""),
        ("http://sub.example.net/enx", ""),
        (None, None),
        ("no scheme", ""),
    ]
    pages = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "page_id long, url string, html string, verdict string")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    found = judge_urls(pages, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [
        ("good.org", "/fr/a", "org/fr/", "allow"),
        ("friend.com", "", None, "allow"),
        ("spam.net", "/x", "net/", "block"),
        ("farm.com", "/y", None, "block"),
        ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        ("sub.example.net", "/enx", "net/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_trust_fades_along_links(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "d", 1)], "src string, dst string, n long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("d", 0.0, 1.0)], "host string, trusted double, blocked double")
    found = {r["host"]: (round(r["trust"], 6), round(r["distrust"], 6)) for r in spread_trust(seeds, links).collect()}
    steps = [round(0.15 * 0.85**i, 6) for i in range(4)]
    assert found == {h: (steps[i], steps[3 - i]) for i, h in enumerate("abcd")}


def test_trust_reaches_every_linked_host_whatever_counts_as_close(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(4)], "src string, dst string, n long")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0)], "host string, trusted double, blocked double")
    assert {r["host"] for r in spread_trust(seeds, links, close=2.0).collect() if r["trust"] > 0} == {f"h{i}" for i in range(5)}
