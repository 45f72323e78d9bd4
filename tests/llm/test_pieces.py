import os

from sentencepiece import SentencePieceProcessor

from triplake.llm import pieces as p

ODD = [None, "", " ", "  two  blanks ", "line\nbreak\ttab", "emoji 🦜 and 漢字", "▁ mark", "x" * 50_000, "a " * 20_000, "é\u0000z", "word"]


def test_ids_equal_the_reference_and_decode_back(spark, data_root, make_documents):
    reference = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = p.read_model()
    for docs in (make_documents(ODD), spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        encoded = p.encode_texts(docs, model)
        for r in encoded.collect():
            text = texts[r.doc_id]
            assert r.token_ids == (None if text is None else reference.encode(text)), repr(text)[:80]
            assert r.exact or "▁" in text
        back = {r.doc_id: r.text for r in p.decode_tokens(encoded, model).collect()}
        assert back == {i: t and t.replace("▁", " ") for i, t in texts.items()}


def test_empty_table(spark, make_documents):
    assert p.tokenize(spark, make_documents(["a"]).limit(0), "").count() == 0


def test_unigram_models_are_rebuilt():
    # a small model made up for the test, written field by field
    def field(number, value):
        if isinstance(value, int):
            return bytes([*varint(number << 3), *varint(value)])
        return bytes([*varint(number << 3 | 2), *varint(len(value))]) + value

    def varint(n):
        while n > 127:
            yield n & 127 | 128
            n >>= 7
        yield n

    def piece(text, score, kind=1):
        import struct
        return field(1, field(1, text.encode()) + bytes([2 << 3 | 5]) + struct.pack("<f", score) + field(3, kind))

    raw = piece("<unk>", 0, 2) + b"".join(piece(t, s) for t, s in [("▁a", -1.0), ("b", -2.0), ("▁ab", -2.5), ("▁", -3.0), ("a", -4.0)])
    raw += field(2, field(3, 1)) + field(3, field(3, 1) + field(4, 0))
    made = p.PieceModel(raw)
    texts = ["ab", "a b", "bab  a"]
    ids, exact = made.encode(texts)
    assert ids == SentencePieceProcessor(model_proto=raw).encode(texts) and all(exact)


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(p, "CACHED", 20)
    model, learnt = p.PieceModel(p.read_model()), []
    learn = model._learn
    monkeypatch.setattr(model, "_learn", lambda new: (learnt.extend(new), learn(new)))
    texts = [f"common rare{n}" if n % 2 else f"seldom{n} scarce{n} ▁odd" for n in range(100)]  # made up for the test
    found = [model.encode([t]) for t in texts]
    assert [ids for (ids,), _ in found] == model.reference.encode(texts)
    assert [exact for _, (exact,) in found] == ["▁" not in t for t in texts]
    assert learnt.count("common") == 1 and len(learnt) == len(set(learnt)) and len(model.known) + len(model.older) <= 30
