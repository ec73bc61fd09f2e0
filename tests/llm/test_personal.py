"""Personal data: hand-worked patterns, gradients, held-out accuracy and odd rows. All data is made up."""

import random
import re

import numpy as np

from ledgerlake.llm import personal, tagger


def kinds(text):
    return [(personal.KINDS[k], text[a:b]) for a, k, b in personal.fixed_spans(text)]


def test_patterns():
    assert kinds("x a.b@c-d.ef. @ y@z") == [("email", "a.b@c-d.ef")]
    assert kinds("1.2.3.4 256.1.1.1 001.02.3.255 1.2.3.4.5.6.7.8") == [("ip", x) for x in ("1.2.3.4", "001.02.3.255", "1.2.3.4", "5.6.7.8")]
    assert kinds("4111 1111-1111 1111, 4111111111111112") == [("card", "4111 1111-1111 1111")]
    assert kinds("call +1 (499) 555-6503! +1 23") == [("phone", "+1 (499) 555-6503")]
    assert kinds("9" * 6000 + ".1.1.1") == []


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_plain_ones():
    """Searches that take runs whole find what a search from every character finds."""
    rng = random.Random(8)
    held = lambda kind, text: kind == "email" or personal._holds(kind, text)
    found = 0
    for alphabet in ("a@.", "a@._-1", "12.", "1 -", "+1 ().-", "ab1@.+- é_"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            want = sorted((m.start(), k, m.end()) for k, kind in enumerate(personal.KINDS) for m in re.finditer(PLAIN[kind], text) if held(kind, m.group()))
            assert personal.fixed_spans(text) == want, text
            found += len(want)
    assert found > 1000


def test_very_long_runs():
    """Searching these from every character would take hours."""
    n = 1_000_000
    assert personal.fixed_spans("7" * n + " 1.2.3.4") == [(n + 1, 1, n + 8)]
    assert personal.fixed_spans("a" * n + " b@c.de " + "@" * n + "a." * n) == [(n + 1, 0, n + 7)]
    assert personal.fixed_spans("1." * n)[-1] == (2 * n - 8, 1, 2 * n - 1)


def made_up(rng):
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    words = lambda: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 12)))
    kind = rng.randrange(5)
    value = ["ab%s@mail%s.example.com" % (number(2), number(1)), ".".join(str(rng.randint(0, 255)) for _ in range(4)), "", f"+1 ({number(3)}) 555-{number(4)}", number(3)][kind]
    return f"{words()} {value} {words()}"


def test_tagger_learns_and_generalises():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(700)]
    labels = [personal.fixed_spans(t) for t in texts]
    model = personal.learn(texts[:500], labels[:500])
    right = total = 0
    for text, own in zip(texts[500:], labels[500:]):
        starts, windows = personal._windows(text)
        if len(starts):
            tags = tagger.decode(model, windows)[:, 16:48]
            found = personal._learned_spans(text, starts, tags, [])
            right += found == own
            total += 1
    assert right >= 0.9 * total > 0


def test_crf_gradient():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    tags = np.array([[0], [2], [1], [1]])
    score = lambda s, m, path: sum(s[t, 0, k] for t, k in enumerate(path)) + sum(m[a, b] for a, b in zip(path, path[1:]))
    loss = lambda s, m: np.log(sum(np.exp(score(s, m, p)) for p in np.ndindex(3, 3, 3, 3))) - score(s, m, tags[:, 0])
    by_score, by_move = tagger._crf_gradient(scores, moves, tags)
    step = 1e-5
    for grad, array, run in ((by_score, scores, lambda a: loss(a, moves)), (by_move, moves, lambda a: loss(scores, a))):
        for i in np.ndindex(array.shape):
            up, down = array.copy(), array.copy()
            up[i] += step
            down[i] -= step
            assert abs((run(up) - run(down)) / (2 * step) - grad[i]) < 1e-5


def test_odd_rows(spark):
    text = "é x@y.zz " + "word " * 40 + "+1 (499) 555-6503"
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, "no 1", 3), (2, None, 4), (3, "", 5)], "doc_id long, text string, found int")
    got = personal.find_personal_data(spark, docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 5 and by_id[2].redacted is None and by_id[3].redacted == ""
    assert by_id[1].redacted == "é [email] " + "word " * 40 + "[phone]"
    assert by_id[1].found[0].start == 2
    assert personal.find_personal_data(spark, docs.limit(0)).count() == 0
