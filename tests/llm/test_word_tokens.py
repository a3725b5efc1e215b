import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from martwright.llm.word_tokens import WordTokenizer, read_tokenizer
from tests.llm.corpus import family_corpus


def test_ids_equal_those_of_the_library():
    rng = random.Random(2)
    parts = [*"aB'sİΣ́9  \n\t\x1c .!<|>", "<|endoftext|>", "<|startoftext|>", "<|startoftext", "'ll", "é", "é", "你", "\xa0", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 20))) for _ in range(20_000)]
    texts += [t or "" for t in family_corpus().values()]
    own = WordTokenizer(read_tokenizer())
    library = Tokenizer.from_str(read_tokenizer())
    ids, ends = own.ids(pa.array([None, *texts]))
    assert ends[1] == 0
    for text, begin, end, encoded in zip(texts, ends[1:-1], ends[2:], library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids[begin:end].tolist() == encoded.ids, repr(text)


def test_tokenizers_that_need_white_space_are_refused():
    other = Tokenizer(models.BPE({c: i for i, c in enumerate("Ġabc'sAĊ")}, []))
    other.pre_tokenizer = pre_tokenizers.ByteLevel()
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(other.to_str())
