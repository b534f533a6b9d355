"""Near and exact duplicates against brute force, SQL and crafted rows."""

from __future__ import annotations

from itertools import combinations
from random import Random

import duckdb
import xxhash
from pyspark.sql import functions as F

from tapsettle.llm.components import connected_components
from tapsettle.llm.exact_dedup import EXACT_DUPLICATES_SQL, duplicate_groups, exact_duplicates
from tapsettle.llm.simhash import fingerprint_links, simhash, simhash_groups
from tests.llm.rows import no_docs, odd_docs


def groups(nodes, links):
    """Smallest member of each node's component, the plain way."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "x long, y long"))
    want = groups({n for link in links for n in link}, links)
    assert {r["node"]: r["root"] for r in found.collect()} == want


def test_links_connect_exactly_the_close_fingerprints(spark):
    draw = Random(7)
    values = {draw.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:6]:  # crowded neighbourhoods and chains
        for _ in range(25):
            centre ^= 1 << draw.randrange(64)
            values.add(centre)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for distance, crowd in ((2, 64), (2, 3), (1, 64), (3, 64)):
        near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
        found = [tuple(r) for r in fingerprint_links(table, distance, crowd).collect()]
        assert groups(signed, found) == groups(signed, near)


def test_fingerprint_of_known_texts():
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("ONE two") == simhash("one\ttwo") != simhash("one two three")
    assert simhash("É a b") != simhash("é a b")


def plain_fingerprint(text):
    """Count every bit of every three-word shingle, one at a time."""
    words = text.translate({c: c + 32 for c in range(65, 91)}).translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_bit_by_bit_count():
    draw = Random(11)
    words = ["a", "The", "É", "日本", "x\u00a0y", "word", "Ünder", "no.", "7"]
    for length in (1, 2, 3, 4, 5, 40, 301):
        text = "".join(draw.choice(words) + draw.choice((" ", "\n", "\t ", "\r\n")) for _ in range(length))
        assert simhash(text) == plain_fingerprint(text)
    assert simhash("one two") == xxhash.xxh64_intdigest(b"one two", seed=42)


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash_groups(odd_docs(spark)).collect()
    assert len(rows) == 9
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[None]["component_id"] == by_id[2]["component_id"] == 1
    assert by_id[3]["fingerprint"] == "0" * 16
    assert by_id[3]["component_id"] == by_id[4]["component_id"] == by_id[5]["component_id"] == 3
    assert simhash_groups(no_docs(spark)).count() == 0


def test_exact_duplicates_match_sql(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        root = f"{data_dir}/{folder}"
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
        got = exact_duplicates(spark, root)
        want = con.sql(EXACT_DUPLICATES_SQL)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_exact_duplicates_of_odd_rows(spark):
    rows = duplicate_groups(odd_docs(spark)).collect()
    assert len(rows) == 9
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows} == {
        (1, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False),
        (3, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True),
        (6, 6, 1, True), (8, 8, 1, True),
    }
    assert duplicate_groups(no_docs(spark)).count() == 0


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = odd_docs(spark)
    same_for_all = duplicate_groups(docs, digest=lambda text: F.substring(text, 1, 0))
    key = lambda r: (str(r["doc_id"]), r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
    assert sorted(map(key, same_for_all.collect())) == sorted(map(key, duplicate_groups(docs).collect()))
