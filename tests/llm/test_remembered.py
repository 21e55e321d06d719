from tallystream.llm.bpe_backtrack import ENTRY_BYTES, Remembered


def test_results_in_use_outlast_those_seen_once():
    asked = []
    known = Remembered(lambda word: asked.append(word) or b"", kept=400 * ENTRY_BYTES)
    for i in range(2000):
        assert known["the"] == known[f"rare{i}"] == b""
    assert asked.count("the") == 1
    assert len(known) + len(known.older) <= 400
