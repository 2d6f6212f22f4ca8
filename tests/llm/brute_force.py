"""Plain Python versions of corpus jobs, for comparison on small tables."""

import hashlib
import re
import string
from collections import defaultdict
from zlib import crc32

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def exact_copies(docs):
    """(doc_id, keep_id, group_size, kept, digest) of (doc_id, text) rows with distinct ids."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(d, max(ids), len(ids), d == max(ids), sha(text)) for text, ids in groups.items() for d in ids}


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_and_siblings(leaves):
    """Root of a list of digests, and for each leaf the siblings before and after it at each level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 16
            paths[leaf].append((level[start:i], level[i + 1 : start + 16]))
            at[leaf] = i // 16
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], paths


def manifest(docs):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of (doc_id, source, lang, n_chars, text) rows."""
    sources = defaultdict(list)
    for doc in sorted(docs):
        sources[doc[1]].append(doc)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_siblings([sha("".join(map(field, d))) for d in sources[s]]) for s in names}
    root, tops = root_and_siblings([trees[s][0] for s in names])
    found = set()
    for name, top in zip(names, tops):
        for doc, path in zip(sources[name], trees[name][1]):
            leaf = sha("".join(map(field, doc)))
            text = doc[4]
            if crc32(str(doc[0]).encode()) % 5 == 0 and text is not None:
                text = text.translate(LOWER)
            node = sha("".join(map(field, (*doc[:4], text))))
            for before, after in path + top:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join(d for step in path + top for side in step for d in side))
            found.add((doc[0], leaf, trees[name][0], root, proof, node, node == root))
    return found


def prefix_tree(conversations):
    """Nodes of {conv_id: [(turn, text length)]} as (conv_id, depth, parent, convs, children, leaves, saved, ends digest)."""
    members, ends, sizes = defaultdict(list), defaultdict(list), {(): 0}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            key = tuple(t for t, _ in turns[:depth])
            members[key].append(conv_id)
            if depth:
                sizes[key] = turns[depth - 1][1]
        ends[tuple(t for t, _ in turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for key in members:
        if key:
            children[key[:-1]] += 1
    for key in members:
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += key not in children
            saved[key[:depth]] += (len(members[key]) - 1) * sizes[key]
    return {
        (min(ids), len(key), min(members[key[:-1]]) if key else None, len(ids), children[key] if key in children else 0,
         leaves[key], saved[key], sha(",".join(map(str, sorted(ends[key])))))
        for key, ids in members.items()
    }


def rebuilt_conversations(rows):
    """Conversations of (conv_id, turn, role, text) rows, each after the first turns of the first one in its family."""
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv_id].append(((role or "", text or ""), len((text or "").encode())))
    shared = {c: crc32(str(c).encode()) % 9 for c in own}
    return {c: own.get(c - c % 5, [])[: shared[c]] + turns[shared[c] :] for c, turns in own.items()}


KNOWN = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]


def known_secrets(text):
    """Spans (start, kind number, end) of the known forms."""
    return sorted(
        (m.start(), kind, m.end())
        for kind, (_, pattern, least) in enumerate(KNOWN)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if len(m.group(1)) >= least
    )
