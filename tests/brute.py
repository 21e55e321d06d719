"""Plain-Python versions of the jobs, row by row and without Spark, giving the tests their expected values."""

from __future__ import annotations

from collections import Counter, defaultdict


def java_split(text):
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def attempts_in_order(batch_rows):
    """batch_rows: iterable of (txid, attempt, seq, sentence) -> list of ((txid, attempt), Counter)."""
    by = defaultdict(Counter)
    seen = set()
    for txid, attempt, seq, sentence in batch_rows:
        seen.add((txid, attempt))
        by[(txid, attempt)].update(java_split(sentence))
    return [(k, by[k]) for k in sorted(seen)]


def fold(state, batch_rows, rule):
    """Apply attempts one at a time; state: dict field -> [value, prev, txid]."""
    st = {k: list(v) for k, v in state.items()}
    for (txid, _attempt), delta in attempts_in_order(batch_rows):
        if rule == "nontransactional":
            for w, d in delta.items():
                cur = st.setdefault(w, [0, None, None])
                cur[0] += d
        elif rule == "transactional":
            for w, d in delta.items():
                cur = st.get(w)
                if cur is None:
                    st[w] = [d, None, txid]
                elif cur[2] != txid:
                    cur[0] += d
                    cur[2] = txid
        elif rule == "opaque":
            for w in set(st) | set(delta):
                d = delta.get(w, 0)
                cur = st.get(w)
                if cur is not None and cur[2] == txid:
                    cur[0] = (cur[1] or 0) + d
                elif w in delta:
                    if cur is None:
                        st[w] = [d, None, txid]
                    else:
                        st[w] = [cur[0] + d, cur[0], txid]
        else:
            raise ValueError(rule)
    return st
