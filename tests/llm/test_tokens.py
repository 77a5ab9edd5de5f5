import os

import pytest
from tokenizers import Tokenizer

from feedcast.llm.tokens import Encoder, joins_no_words, read_tokens, write_tokens
from feedcast.session import new_work_dir


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_round_trip(spark, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert joins_no_words(path) == by_word
    texts = ["It's a  test\n\nof 123 words", None, "", " ", "é ́x\x1c\x85y z\tq", "<|endoftext|> a<|endoftext|>b",
             "don't 'S ΣΑΣ İstanbul ǅ 漢字かな 👩‍👩‍👧", "\n", "x" * 3000, "a b " * 3000]
    rows = [(len(texts) - i, t, 0) for i, t in enumerate(texts)] + [(3, "again", 0), (None, "no id", 0)]
    folder = new_work_dir(spark, "tokens") + "/files"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, shard int"), folder, path, 1)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in read_tokens(spark, folder).sort("start").collect()] == want


def test_empty_table(spark):
    folder = new_work_dir(spark, "tokens") + "/files"
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert read_tokens(spark, folder).count() == 0


def test_encoder_keeps_a_bounded_number_of_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, most = Encoder(path, by_word=True), 0
    for begin in range(0, 300_000, 20_000):
        # Made-up words, none of them twice.
        text = " ".join(f"w{n}" for n in range(begin, begin + 20_000))
        assert encoder([text]) == encoder._encoded([text])
        most = max(most, len(encoder.known))
    assert most <= 200_000


def test_marks_leave_no_more_words_to_learn():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(path, by_word=True)
    texts = ["Stone, stone. (stone) stone!? stone\n", "a.'s b.. c, d. e", "«stone».", "stone's, 3.14, ...stone... é.\u0301 x=\u0338 .", ""]
    assert encoder(texts) == encoder._encoded(texts)
    assert "stone" in encoder.known and not {"stone.", "stone!?", "Stone,"} & set(encoder.known)
