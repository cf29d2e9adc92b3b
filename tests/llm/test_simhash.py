import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from racketlab.llm.components import EDGE_SCHEMA, connected_components
from racketlab.llm.reports import simhash_groups
from racketlab.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from racketlab.llm.staging import workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_groups_brute_force(
    fingerprints: list[int], max_distance: int
) -> list[set[int]]:
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group.extend(neighbors)
        groups.append(set(group))
    return groups


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = generate_text(1, 1500)
    near_duplicates = [
        long_text.replace(word, "Changed", 1) for word in long_text.split()[:400:20]
    ]
    texts = [
        *(generate_text(seed, 80) for seed in range(2, 30)),
        *near_duplicates,
        long_text,
        long_text.upper(),
        generate_text(0, 20_000),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_fingerprints_and_groups_match_brute_force(spark, rows, tmp_path):
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    expected = Counter()
    for group in find_groups_brute_force([value for _, value in fingerprints], 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members
        )
    assert (
        Counter(map(tuple, simhash_groups(spark, str(tmp_path)).collect())) == expected
    )
    assert len({value for _, value, group in expected if group == 28}) > 1


@pytest.mark.parametrize(("max_distance", "cell_size"), [(2, 4), (3, 64)])
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, cell_size
):
    rng = random.Random(3)
    varying_bits = [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        11,
        14,
        17,
        20,
        23,
        25,
        40,
        41,
        55,
        62,
        63,
    ]
    skewed_hashes = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.4) for _ in range(900)
    }
    fingerprints = np.array(sorted(skewed_hashes), np.uint64).view(np.int64).tolist()
    with workspace(spark, "test") as stage:
        fingerprints_df = documents(spark, zip(fingerprints), "fingerprint bigint")
        roots = dict(
            find_fingerprint_components(
                fingerprints_df, stage, max_distance, cell_size
            ).collect()
        )
    groups = find_groups_brute_force(fingerprints, max_distance)
    assert roots == {
        member: min(group) for group in groups for member in group - {min(group)}
    }
    assert 1 < len(groups) < len(fingerprints) - 50


def test_components_span_tasks_and_batches(spark, eager_slicing):
    nodes = random.Random(0).sample(range(-100, 100), 200)
    chains = [nodes[:120], nodes[120:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        with workspace(spark, "test") as stage:
            roots = dict(
                connected_components(
                    documents(spark, edges, EDGE_SCHEMA), stage
                ).collect()
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert roots == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, capsys):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    deduped_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    )  # One for the documents and one for the retained keys.
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.component_id) for row in deduped_df.collect()
    ) == Counter(
        (doc_id, "mine")
        for doc_id in (9001, 9004, 9005, 9006, 9007, 9008, 9008, None, -5)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
