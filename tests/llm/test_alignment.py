import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.alignment import align_tokens, cut_groups, rate_links
from ledgerloom.llm.tokens import ByteEncoder, byte_alphabet, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "a", "two  spaces\n and\ttabs ", "naïve ÉCOLE 漢字 кот ﬁ ½ \x00", "has ▁ in it", "<s> </s> <0x41>",
         "<|endoftext|>", "unseparated" * 300, "word " * 2000, " " * 6000 + "x", "a", "a"]


def plain(text):
    """Groups and links by walking both token lists side by side."""
    import sentencepiece

    tokenizer = Tokenizer.from_file(tokenizer_file(A))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    if not text:
        return [], []
    alphabet = byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in tokenizer.id_to_token(i)))
         for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
          else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    if any(b"".join(d for _, d in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    owner_a = [k for k, (_, d) in enumerate(a) for _ in d]
    owner_b = [k for k, (_, d) in enumerate(b) for _ in d]
    links = sorted(set(zip(owner_a, owner_b, strict=True)))
    groups, last = [], None
    for i, j in links:
        if last is None or (i != last[0] and j != last[1]):
            groups.append(([], []))
        if i not in groups[-1][0]:
            groups[-1][0].append(i)
        if j not in groups[-1][1]:
            groups[-1][1].append(j)
        last = i, j
    shown = [",".join(str(a[i][0]) for i in x) + "|" + ",".join(str(b[j][0]) for j in y) for x, y in groups]
    return shown, [(a[i][0], b[j][0]) for i, j in links]


def test_groups_lie_between_shared_ends():
    rnd = random.Random(5)
    for _ in range(300):
        n = rnd.randint(1, 40)
        a = sorted({rnd.randint(1, n) for _ in range(rnd.randint(0, n))} | {n})
        b = sorted({rnd.randint(1, n) for _ in range(rnd.randint(0, n))} | {n})
        groups = cut_groups(a, b)
        assert [a[s[1] - 1] for s in groups] == [b[s[3] - 1] for s in groups] == sorted(set(a) & set(b))
        assert [s[0] for s in groups] == [0, *[s[1] for s in groups[:-1]]]


def test_documents_equal_a_plain_walk(spark):
    rnd = random.Random(7)
    texts = TEXTS + ["".join(rnd.choice(["the", "ing", " ", " ", "É", "  ", "\n", "1", "'s", "."]) for _ in range(50))
                     for _ in range(30)]
    rows = [(i % 40, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    want, count = [], Counter()
    for i, t, _ in rows:
        shown, links = plain(t)
        want.append((i, shown, links))
        count.update(links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = Counter((i, len(shown), ";".join(shown), len(links), sum(count[k] == most[k[1]] for k in links),
                        sum(count[k] for k in links)) for i, shown, links in want)
    aligned = align_tokens(docs, tokenizer_file(A), tokenizer_file(B))
    for at_once in (1_000_000, 40):
        got = rate_links(aligned, at_once).collect()
        assert Counter((r["doc_id"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"])
                       for r in got) == expected
    assert all(r["n_a"] == sum(g.split("|")[0].count(",") + 1 for g in r["groups"].split(";") if g) for r in got)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_tokens(docs, tokenizer_file(A), tokenizer_file(B))).count() == 0


def test_ids_equal_those_of_the_vocabularys_own_library():
    encoder = ByteEncoder(tokenizer_file(A))
    own = Tokenizer.from_file(tokenizer_file(A))
    own.encode_special_tokens = True
    texts = [t or "" for t in TEXTS] + [" " * 200_000, "\n \t" * 3000 + "end"]
    assert encoder.ids(texts) == [own.encode(t, add_special_tokens=False).ids for t in texts]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        ByteEncoder(tokenizer_file("word_bpe_49k.json"))
