import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from martwright.llm import byte_bpe
from tests.llm.corpus import documents, family_corpus

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(count):
    rng = random.Random(8)
    parts = [*"'srtvemld  \n\t x9.-'", "'re", "'ll", "é", "ß", "٣", "½", "你", " ", " ", "　", "\x1c", "😀", "́", "'S"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_ids_equal_those_of_the_library(ranks, library):
    texts = [*odd_texts(20_000), *(t or "" for t in family_corpus().values()), "'" * 3000, "ab" * 4000, " " * 500 + "x"]
    pieces, counts = byte_bpe.cut_pieces(pa.array([None, *texts]))
    merged = {p: byte_bpe.merge(p, ranks) for p in set(pieces.to_pylist())}
    own, at = pieces.to_pylist(), counts[0]
    assert at == 0
    for text, count in zip(texts, counts[1:].tolist(), strict=True):
        assert [i for p in own[at : at + count] for i in merged[p]] == library.encode_ordinary(text), repr(text)
        at += count


def test_round_trip(spark, ranks, library):
    texts = family_corpus() | {100_000 + i: t for i, t in enumerate(odd_texts(300))}
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in rows} == {i: t or "" for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert byte_bpe.encode(documents(spark, []), ranks).collect() == []


def test_report(spark, workdir, library):
    texts = family_corpus(9)
    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoding_report(spark, workdir).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert found[i] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
