"""Test the jobs on the sample tables against plain Python references or held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from addonkeys.llm import jobs
from addonkeys.llm.__main__ import main
from tests.llm import (
    test_credentials,
    test_grid_join,
    test_mixing,
    test_repeats,
    test_simhash,
)
from tests.llm.corpus import documents, generate_text, min_reachable_ids
from tests.support import as_multiset, collect_tuples


def read_sample_rows(sample_dir, table_name, *columns):
    return collect_tuples(
        pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
    )


def expected_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }


def test_url_verdicts(spark, sample_dir):
    expected = []
    for page_id, url in read_sample_rows(sample_dir, "pages", "page_id", "url"):
        _, host, path, _, _ = urlsplit(url or "")
        matching_rules = [
            r
            for r in jobs.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        expected.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                rule.verdict if rule else "allow",
                None,
            )
        )
    assert as_multiset(jobs.url_verdicts(spark, sample_dir)) == as_multiset(expected)


def test_embedding_duplicates(spark, sample_dir):
    records = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    singletons = [(vec_id, 0, vec_id, True) for vec_id, vector in records if not vector]
    expected = test_grid_join.brute_force_groups(
        [record for record in records if record[1]], 0.9
    )
    assert as_multiset(jobs.embedding_duplicates(spark, sample_dir)) == as_multiset(
        expected + singletons
    )


def test_embedding_neighbours(spark, sample_dir):
    ids, vectors = map(
        np.array,
        zip(
            *[
                r
                for r in read_sample_rows(
                    sample_dir, "embeddings", "vec_id", "embedding"
                )
                if r[1]
            ]
        ),
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[i], ids[j])
        for i in np.flatnonzero(ids % 20 == 0)
        for j in np.argsort(-scores[i])[:20]
    }
    result_df = jobs.embedding_neighbours(spark, sample_dir)
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = set(collect_tuples(result_df.select("query_id", "vec_id")))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_quality_scores_do_not_depend_on_held_out_labels(
    spark, sample_dir, texts, tmp_path
):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_tuples(jobs.quality_scores(spark, sample_dir))
    assert as_multiset([row[:2] for row in rows]) == as_multiset(
        [(doc_id, expected_fold(doc_id, 5) == 0) for doc_id in texts]
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    assert (
        np.mean(
            [
                p == labels[i]
                for i, held_out, _, p in rows
                if held_out and labels.get(i) is not None
            ]
        )
        >= 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    corrupted_labels = [
        (doc_id, quality if expected_fold(doc_id, 5) else 0)
        for doc_id, quality in labels.items()
    ]
    spark.createDataFrame(corrupted_labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert as_multiset(jobs.quality_scores(spark, str(tmp_path))) == as_multiset(rows)


def test_secret_findings_via_cli(spark, sample_dir, texts, tmp_path):
    expected = []
    for doc_id, text in texts.items():
        spans = test_credentials.high_confidence_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    main(["secret_findings", "--data", sample_dir, "--out", f"{tmp_path}/out"])
    assert as_multiset(
        spark.read.parquet(f"{tmp_path}/out").drop("spans")
    ) == as_multiset(expected)


def test_packed_sequences(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    token_ids = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for i, text in texts.items()
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    pieces = sorted(collect_tuples(jobs.packed_sequences(spark, sample_dir)))
    for doc_id, start, length, crc, doc_tokens, sequence_id, _, _ in pieces:
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(token_ids[doc_id]))
        assert crc == zlib.crc32(token_ids[doc_id][start : start + length])
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert max(
        tokens_per_sequence.values()
    ) == 4096 and tokens_per_sequence.total() > 0.99 * 4096 * len(tokens_per_sequence)


def test_source_mix(spark, sample_dir, texts):
    sizes, sampled_words = Counter(), Counter()
    for doc_id, source in read_sample_rows(sample_dir, "documents", "doc_id", "source"):
        sizes[source] += len(texts[doc_id].encode().split())
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = test_mixing.reference_targets(sizes, weights, 1, 3)
    for row in jobs.source_mix(spark, sample_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained_bytes in test_repeats.brute_force_repeats(
            texts.items(), 400, keep_first=False
        )
    ]
    assert as_multiset(jobs.repeated_passages(spark, sample_dir)) == as_multiset(
        expected
    )


def test_repeats_of_at_least_400_bytes_count_as_removed_without_changing_n_bytes(
    spark, tmp_path
):
    long_text, short_text = (
        generate_text(seed, 200, "ka lo mi ne su".split())[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    assert min(len(long_text.split()), len(short_text.split())) > 50
    records = [
        (1, f"<{long_text}>"),
        (2, f"[{long_text}]"),
        (3, f"<{short_text}>"),
        (4, f"[{short_text}]"),
        (5, generate_text(3, 100)),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert as_multiset(result_df) == as_multiset(
        [(doc_id, len(text.encode()), 400 * (doc_id < 3)) for doc_id, text in records]
    )


def test_simhash_duplicates(spark, sample_dir, texts):
    fingerprints = [test_simhash.reference_fingerprint(text) for text in texts.values()]
    groups = min_reachable_ids(
        list(texts), test_simhash.hamming_adjacency_matrix(fingerprints, 4)
    )
    expected = list(zip(texts, map("{:016x}".format, fingerprints), groups))
    assert as_multiset(jobs.simhash_duplicates(spark, sample_dir)) == as_multiset(
        expected
    )


def test_document_languages_do_not_depend_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    langs = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_tuples(jobs.document_languages(spark, sample_dir))
    assert as_multiset([row[:2] for row in rows]) == as_multiset(
        [(doc_id, expected_fold(doc_id, 4) == 2) for doc_id in langs]
    )
    assert (
        np.mean(
            [
                lang == langs[i]
                for i, held_out, lang, _, _ in rows
                if held_out and langs[i]
            ]
        )
        > 0.97
    )
    assert np.mean([rejected for *_, rejected in rows]) < 0.03

    docs_df = jobs.read(spark, sample_dir, "documents")
    corrupted_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    corrupted_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert as_multiset(jobs.document_languages(spark, str(tmp_path))) == as_multiset(
        rows
    )
