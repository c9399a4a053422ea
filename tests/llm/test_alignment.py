"""Token alignment, compared with a plain calculation over made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from paymatch.llm import alignment
from paymatch.llm.alignment import align_tokenizers, links_in, planes_of

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = [None, "", " ", "a", " a", "a  b\n\n c\t", "it's  12,5 €…", "x<|endoftext|> y <s> </s>", "ÄÖ ΣΑΣ é 漢字 \U0001f600", "▁a b",
             "\x1c\x85\xa0 nbsp　c", "don't  stop\r\n", "word " * 3000, "long" * 2000, "a  b\n\n c\t", "é ﬁ ① ​ z", "a\x00b"]


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain_alignment(texts):
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    signs = {chr(alignment.byte_signs().get(b, b)): b for b in range(256)}
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_pieces = [bytes(signs[c] for c in first.id_to_token(i)) for i in a]
        b_pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in ((i, second.id_to_piece(i)) for i in b)]
        data = (" " + (text or "")).encode()
        if not text or b"".join(a_pieces) != data or b"".join(b_pieces) != data:
            found.append(([], [], [], []))
            continue
        a_spans, b_spans = spans(a_pieces), spans(b_pieces)
        links, first_open = [], 0
        for x, (start, end) in zip(a, a_spans):
            while b_spans[first_open][1] <= start:
                first_open += 1
            links += [(x, y) for y, (s, e) in zip(b[first_open:first_open + 50], b_spans[first_open:]) if s < end and start < e]
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            p, q = sum(e <= end for _, e in a_spans[i:i + 200]) + i, sum(e <= end for _, e in b_spans[j:j + 200]) + j
            groups.append(f"{','.join(map(str, a[i:p]))}|{','.join(map(str, b[j:q]))}")
            i, j = p, q
        found.append((a, b, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in found]


@pytest.mark.parametrize("chars", [alignment.BLOCK_CHARS, 500])
def test_alignment_equals_a_plain_calculation(spark, monkeypatch, chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", chars)
    monkeypatch.setattr(alignment, "MEMO_WORDS", chars)
    rng = random.Random(6)
    texts = ODD_TEXTS + [" ".join(rng.choice(["the", "untying", "ñandú", "x1,y", "zz\nq", "Tokenizers"]) for _ in range(40)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, BYTES, PIECES).collect()}
    assert got == dict(enumerate(plain_alignment(texts)))
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def test_planes_hold_every_link():
    rng = np.random.default_rng(3)
    links = np.concatenate([rng.integers(0, 40, 4000) << alignment.PLACE_BITS | rng.integers(0, 900, 4000), np.full(37, 7 << alignment.PLACE_BITS | 899)])
    expected = Counter(links.tolist())
    for table in (links, np.zeros(0, np.int64)):
        pairs, planes = planes_of(table.copy(), 900)
        row, place, times = links_in(planes)
        assert dict(zip((pairs[row] << alignment.PLACE_BITS | place).tolist(), times.tolist())) == (expected if len(table) else {})
    pairs, planes = planes_of(links.copy(), 900)
    assert links_in(planes.slice(5, 3))[0].max() == 2
