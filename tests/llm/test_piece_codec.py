import os
from hashlib import sha256

import sentencepiece
from odd_documents import empty_documents, odd_documents

from tidemark.llm.piece_codec import encode_documents


def test_ids_and_text_equal_the_encoder_of_the_model(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = odd_documents(spark)
    rows = encode_documents(docs, path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = model.encode(row.text or "", add_eos=True)
        assert (row.ids, row.decoded) == (ids, model.decode(ids)), repr(row.text)
    assert encode_documents(empty_documents(spark), path).count() == 0


def test_digests_are_those_of_the_ids_and_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = odd_documents(spark).where("row is not null").dropDuplicates(["row"]).select("row", "text")
    whole = {r.row: r for r in encode_documents(docs, path).collect()}
    for r in encode_documents(docs, path, digests_only=True).collect():
        ids = whole[r.row].ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(whole[r.row].decoded.encode()).hexdigest())
