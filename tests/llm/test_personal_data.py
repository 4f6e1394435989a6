import tracemalloc
import re

import numpy as np
import pytest

from changelens.llm import char_tagger
from changelens.llm import personal_data as pd_

# All addresses and numbers here are made up for the test.
TEXTS = [
    "", "none", "a.b%c+d@x-1.example.com, @x.y a@b a@@b.c a@b.c@d.e x@y.z.", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.255 1.2.3",
    "4111 1111-1111 1111 4111111111111112 41111111111111111111111 0000000000000", "+1 (578) 555-6437 +12 34 +123456789012345678 +1-2-3-4-5-6-7-8-9.",
    "é🙂 tel +49 30 1234567\nmail ü@x.de ö.a@x.de", "1" * 5000, "1." * 3000, "a" * 5000 + "@", "@" * 3000, "+1 " * 2000, "a@b.c" * 50, "1 2 3 4 5 6 7 8 9 0 1 2 3",
]


def plain(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for kind, form, sizes in ((2, r"[0-9]([\x20-]?[0-9])+", range(13, 20)), (3, r"\+[0-9][\x20().0-9-]+[0-9]", range(9, 16))):
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
            if len(digits) in sizes and (kind == 3 or sum(doubled) % 10 == 0):
                out.append((kind, *m.span()))
    return sorted(out)


@pytest.mark.parametrize("text", TEXTS)
def test_rules_equal_plain_search(text):
    assert sorted(pd_.rule_spans(text)) == plain(text)


def made_up_texts(n, seed):
    rng = np.random.default_rng(seed)
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    for _ in range(n):
        words = [str(rng.choice(["the", "of", "ering", "anthe", "12", "x7"])) for _ in range(30)]
        words[int(rng.integers(30))] = str(
            rng.choice([f"ab.{digits(2)}@mail{digits(1)}.example.com", f"+1 ({digits(3)}) 555-{digits(4)}", f"10.{rng.integers(99)}.{rng.integers(99)}.7"])
        )
        yield " ".join(words)


def test_tagger_learns_spans_and_finds_other_spellings(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up_texts(1200, 1))], "doc_id long, text string, base string")
    model = pd_.fit(docs)
    held_out = list(made_up_texts(200, 2))
    hits = [set(pd_.rule_spans(t)) <= set(found) for t, found in zip(held_out, pd_.tagged_spans(model, held_out), strict=True)]
    assert np.mean(hits) > 0.9
    other = "the of anthe 1 (578) 555-6437 ering the of"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, other), (4, "the of " * 20_000 + "me@example.com")], "doc_id long, text string")
    got = {r.doc_id: r for r in pd_.find_personal_data(odd, model).collect()}
    assert got[1].spans == got[2].spans == "" and got[3].n_phone == 0 and "phone:" in got[3].spans
    assert got[4].base == "email:140000:140014" and got[4].n_email == 1
    assert pd_.find_personal_data(odd.limit(0), model).count() == 0


def test_no_span_is_torn_where_windows_meet(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(1200, 1))), "doc_id long, text string")
    model = pd_.fit(docs)
    found = []
    for shift in range(pd_.WINDOW):  # the same number at every position of a window
        text = "of " * 30 + "x" * shift + " call (578) 555-6437 now " + "the " * 20
        at = text.index("(")
        found.append(any(kind == 3 and a <= at + 1 and b >= at + 13 for kind, a, b in pd_.tagged_spans(model, [text])[0]))
    assert np.mean(found) > 0.9


def test_long_texts_full_of_digits_take_bounded_memory():
    tracemalloc.start()
    pd_.tagged_spans(char_tagger.new_params(len(pd_._SYMBOLS) + 1, 9), ["7 " * 200_000])
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    rows, tags = rng.integers(0, 5, (3, 6)), rng.integers(0, 3, (3, 6))
    p = {k: v.astype(np.float64) for k, v in char_tagger.new_params(5, 3, 4, 3).items()}

    def loss():
        scores = char_tagger._scores(p, rows)[0].astype(np.float64)
        left, own = scores[0], scores[0][np.arange(3), tags[:, 0]]
        for t in range(1, 6):
            left = scores[t] + char_tagger._logsum(left[:, :, None] + p["moves"], 1)
            own = own + scores[t][np.arange(3), tags[:, t]] + p["moves"][tags[:, t - 1], tags[:, t]]
        return float((char_tagger._logsum(left, 1) - own).mean())

    slopes = char_tagger._step(p, rows, tags)
    for name, value in p.items():
        at = tuple(0 for _ in value.shape)
        value[at] += 1e-2
        up = loss()
        value[at] -= 2e-2
        down = loss()
        value[at] += 1e-2
        assert slopes[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-3), name
