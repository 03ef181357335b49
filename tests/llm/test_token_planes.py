import io
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tagtide.llm import tokenizer
from tagtide.llm.jobs import packed_tokens
from tagtide.llm.plane_format import BIT_PLANES, BYTE_PLANES, pack_chunk, read_chunk
from tagtide.llm.token_planes import read_token_planes, write_token_planes
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, table

VOCABULARY = tokenizer.default_vocabulary_path()
ENCODER = tokenizer.Encoder(Path(VOCABULARY).read_text())
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY)
REFERENCE_TOKENIZER.encode_special_tokens = True


def encode(text: str | None, library: Tokenizer = REFERENCE_TOKENIZER) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def encode_all(encoder: tokenizer.Encoder, texts: list) -> list[list[int]]:
    slices = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [
        ids[start:end].tolist()
        for ids, offsets in slices
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none()
        | strategies.text()
        | strategies.text("   \n\t\r\x0b\x1c\x85\xa0\u2028\u3000'stab1.é東«")
        | strategies.text("\n 'srel.")
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_all(ENCODER, texts) == list(map(encode, texts))


def test_texts_are_encoded_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(tokenizer, "SLICE_BYTES", 10)
    texts = ["", "a few words here", None, "b", "", "and some more of them", ""]
    assert len(list(ENCODER.encode(pa.array(texts)))) > 1
    assert encode_all(ENCODER, texts) == list(map(encode, texts))


def test_other_vocabularies_fall_back_to_full_text_encoding():
    path = Path(VOCABULARY).with_name("word_bpe_49k.json")
    texts = ["Mixed  CASE text", "", "école 12"]
    reference = Tokenizer.from_file(str(path))
    assert encode_all(tokenizer.Encoder(path.read_text()), texts) == [
        encode(text, reference) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(0, 2**32 - 1)),
    strategies.sampled_from([BIT_PLANES, BYTE_PLANES]),
)
def test_chunk_round_trips(ids, plane_bits):
    stream = io.BytesIO(pack_chunk(np.array(ids, np.uint32), plane_bits, 1) + b"next")
    assert read_chunk(stream).tolist() == ids
    assert stream.read() == b"next"


def test_planes_compress_better_than_raw_ids_and_detect_corruption():
    ids = np.random.default_rng(0).integers(0, 1024, 1 << 16).astype(np.uint32)
    chunk = bytearray(pack_chunk(ids, BYTE_PLANES, 1))
    assert len(chunk) < 0.9 * len(zstandard.compress(ids.tobytes(), 1))
    # Flip one bit to simulate corruption.
    chunk[1000] ^= 1
    with pytest.raises(zstandard.ZstdError):
        read_chunk(io.BytesIO(chunk))


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
def test_edge_case_documents_round_trip_in_id_order(
    spark, as_on_a_cluster, tmp_path, plane_bits
):
    documents = edge_case_documents()
    out_dir = str(tmp_path / "with space")
    index_df = write_token_planes(
        table(spark, documents), out_dir, VOCABULARY, 2, 999, plane_bits
    )
    stored = read_token_planes(index_df, out_dir).orderBy("start").collect()
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored) == Counter(
        (doc_id, (*encode(text), 2)) for doc_id, text, *_ in documents
    )
    non_null_ids = sorted(row[0] for row in documents if row[0] is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    n_shards = index_df.select("shard").distinct().count()
    assert n_shards > 1 and index_df.filter("n_ids != 999").count() <= n_shards


def test_index_supports_random_access_and_ignores_orphan_files(spark, out):
    documents = [(n, f"text number {n} " * (n % 7)) for n in range(200)]
    index_df = write_token_planes(
        table(spark, documents), out, VOCABULARY, 2, block_ids=16
    )
    (Path(out) / "shards" / "000000-left-by-a-lost-task.planes").write_bytes(
        b"unfinished"
    )
    filtered_index_df = index_df.filter("array_contains(documents.doc_id, 139)")
    tokens_by_doc = dict(
        rows(read_token_planes(filtered_index_df, out), "doc_id", "ids")
    )
    assert (
        tokens_by_doc[139] == [*encode(documents[139][1]), 2] and len(tokens_by_doc) < 5
    )
    entry = filtered_index_df.first()
    chunk = (Path(out) / entry.file).read_bytes()[entry.byte_offset :][
        : entry.byte_length
    ]
    assert len(read_chunk(io.BytesIO(chunk))) == entry.n_ids
    with pytest.raises(FileExistsError):
        write_token_planes(table(spark, documents), out, VOCABULARY, 2)


def test_empty_input_produces_empty_index(spark, out):
    index_df = write_token_planes(table(spark, []), out, VOCABULARY, 2)
    assert index_df.isEmpty() and read_token_planes(index_df, out).isEmpty()


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(packed_tokens(spark, sample_dir)) == expected
