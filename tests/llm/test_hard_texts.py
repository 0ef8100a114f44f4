"""Texts that are hard for patterns, counts and tokenizers."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from traffic_lake.llm import packing, quality_rules, surrogates


def test_long_words_and_addresses_get_surrogates(spark):
    # Made-up addresses and numbers.
    texts = {1: "a@b" + ".c" * 8_000, 2: "x" * 1_000_000, 3: "call +358 40 123 4567 or +49 170 1234567 or +1 415 555 0123", 4: "x.y-z@mail.example, ok"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_private_data(docs, "made-up key").collect()}
    assert got[1] != texts[1] and len(got[1]) == len(texts[1]) and got[2] == texts[2]
    assert [part.split()[0] for part in got[3].split("+")[1:]] == ["358", "49", "1"]
    assert got[3] != texts[3] and got[4].endswith(".example, ok") and "x.y-z@mail" not in got[4]
    assert surrogates.replace_private_data(docs.limit(0), "made-up key").count() == 0


def test_repeated_words_equal_brute_force(spark):
    draw, texts = random.Random(4), []
    for number in range(80):
        texts.append((number, " ".join(draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randrange(60)))))
    texts += [(100, None), (101, " ".join(f"w{i % 7000}" for i in range(14_000)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.with_counts(docs).collect()}
    for number, text in texts:
        words, seen = (text or "").split(), {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        assert got[number] == len({i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)})


def test_word_tokens_are_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["DİZİ.", "İ! ǅ, ŉ; straße.", "Ärger... ﬁn?", "á. É:"]
    ids, bounds = packing.WordTokens(path).ids(pa.array(texts))
    whole = [encoded.ids for encoded in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole


def test_new_words_are_tokenised_many_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(3)
    # Made-up words; the letters U+0958 and U+FB1D are taken apart by the tokenizer.
    words = ["".join(draw.choices("abcdeéüßжя漢", k=draw.randint(1, 9))) + draw.choice(["", ".", ",", "?!"]) for _ in range(3000)]
    texts = [" ".join(words), "\u0958. \ufb1d, don't 12,5 x\u00a0y \u2003 ... a-b! <|endoftext|> <|ENDOFTEXT|>", " ".join(words[::-1])]
    tokens, sizes = packing.WordTokens(path), []

    class Counted:
        def encode_batch_fast(self, parts, **options):
            sizes.append(len(parts))
            return whole.encode_batch_fast(parts, **options)

    whole, tokens.tokenizer = tokens.tokenizer, Counted()
    for closing in (tokens.closing, ~tokens.closing):  # the second time, ends of words are not recognised
        tokens.closing = closing
        tokens.forget()
        ids, bounds = tokens.ids(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [found.ids for found in whole.encode_batch(texts, add_special_tokens=False)]
    assert sum(sizes[:2]) < 50 < 1000 < sum(sizes[2:])


def test_fillings_waste_as_little_as_possible():
    def sequences(lengths, size):
        found = packing.fillings(np.bincount(lengths, minlength=size + 1), size)
        assert sorted(n for times, held in found for n in held * times) == sorted(lengths)
        assert all(sum(held) <= size for _, held in found)
        return sum(times for times, _ in found), found

    assert sequences([900] * 1000 + [799] * 4000, 4096)[0] == 1000
    draw = random.Random(6)
    for _ in range(60):
        lengths, size = [draw.randint(3, 40) for _ in range(draw.randint(1, 11))], draw.randint(40, 90)
        _, found = sequences(lengths, size)
        largest = max(lengths)
        others = sorted(lengths)[:-1]
        fullest = max(sum(some) for n in range(len(others) + 1) for some in combinations(others, n) if sum(some) <= size - largest)
        assert sum(found[0][1]) == largest + fullest
