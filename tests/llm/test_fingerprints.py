import numpy as np

from shiftwise.llm import syncmers


def _words(seed, n):
    """Made-up words for the tests."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 1 << 40, n))


def test_passages_keep_their_anchors_in_long_texts():
    passage, text = _words(0, 50), _words(1, 20_000)
    whole = f"{text} {passage} {text}"
    inside = {a[:8] for a in syncmers.printed(syncmers.anchors(passage)).split(".")}
    assert len(inside) > 50
    assert inside <= {a[:8] for a in syncmers.printed(syncmers.anchors(whole)).split(".")}


def test_insertions_and_moved_passages_keep_texts_alike():
    first, second, new = _words(2, 300), _words(3, 300), _words(4, 60)
    whole = syncmers.anchors(f"{first} {second}")
    assert syncmers.likeness(whole, syncmers.anchors(f"{first} {new} {second}")) > 0.9
    assert syncmers.likeness(whole, syncmers.anchors(f"{second} {first}")) > 0.95
    assert syncmers.likeness(whole, syncmers.anchors(_words(5, 600))) < 0.05
