"""Token alignment against a walk over single bytes.  All texts are made up for these tests."""

import base64
import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken

from txnrisk.llm import alignment
from txnrisk.llm.byte_pairs import SPLIT_PATTERN

TEXTS = [None, "", " ", "one", "Tokenisation straddles bound-aries.", "Tokenisation straddles bound-aries.",
         "İstanbul ſharp Ünicode 漢字かな 🙂🙂", "<s>not special</s><|endoftext|><0x41>", "a piece mark ▁ inside", "tab\tand\n\nlines  ",
         "x" * 4000, "many words of one text, " * 3000, "\0 control \x01", "123456 7.89"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    lines = open(os.path.join(folder, alignment.RANK_FILE), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), model


def _tokens(text, tokenizers):
    """Ids of both tokenizers with the bytes that each covers."""
    ranks, model = tokenizers
    if not text:
        return [], []
    a, b = [(i, ranks.decode_single_token_bytes(i)) for i in ranks.encode_ordinary(" " + text)], []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    return (a, b) if b"".join(x for _, x in b) == (" " + text).encode() else ([], [])


def _aligned(text, tokenizers):
    a, b = _tokens(text, tokenizers)
    owner_a, owner_b = ([n for n, (_, token) in enumerate(side) for _ in token] for side in (a, b))
    links = sorted(set(zip(owner_a, owner_b)))
    ends_a, ends_b = ({sum(len(t) for _, t in side[:n + 1]): n + 1 for n in range(len(side))} for side in (a, b))
    groups, from_a, from_b = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)) if len(a) < 3000 else []:
        groups.append(",".join(str(i) for i, _ in a[from_a:ends_a[cut]]) + "|"
                      + ",".join(str(i) for i, _ in b[from_b:ends_b[cut]]))
        from_a, from_b = ends_a[cut], ends_b[cut]
    return len(a), len(b), ";".join(groups), [(a[i][0], b[j][0]) for i, j in links]


def test_matches_walk_over_bytes(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, `block` string, links int")
    got = {r.doc_id: r for r in alignment.align_tokens(docs).collect()}
    want = [_aligned(t, tokenizers) for t in TEXTS]
    holders = Counter(pair for *_, links in want for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links))
        assert r.n_best == sum(holders[p] == best[p[0]] for p in links)
        assert r.count_sum == sum(holders[p] for p in links)
        if n_a < 3000:
            assert r.groups == groups
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)


def test_digest_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "other")], "doc_id long, text string")
    plain, digests = (sorted((r.doc_id or 0, r.groups) for r in alignment.align_tokens(docs, digest=d).collect())
                      for d in (False, True))
    assert digests == [(i, hashlib.sha256(g.encode()).hexdigest()) for i, g in plain]
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_documents_without_tokens_have_an_empty_digest(spark, odd_dir):
    got = alignment.align_documents(spark, odd_dir).toPandas()
    assert len(got) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert ((got.n_a == 0) == (got.groups_sha256 == "")).all()
