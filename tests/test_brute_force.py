"""Jobs without an SQL statement, checked against plain-Python computations."""

import math
from collections import defaultdict

from tickertone.plans import analytics, posts


def test_comention_components_match_union_find(spark, sf001):
    tags = posts.tag_mentions(spark, sf001).collect()
    per_post = defaultdict(set)
    for r in tags:
        per_post[(r["partition"], r["offset"])].add(r["symbol"])
    pair_posts = defaultdict(int)
    for syms in per_post.values():
        s = sorted(syms)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                pair_posts[(a, b)] += 1
    edges = [p for p, n in pair_posts.items() if n >= 3]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    degree = defaultdict(int)
    for a, b in edges:
        degree[a] += 1
        degree[b] += 1
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in degree:
        members[find(v)].append(v)
    expected = {v: (min(members[find(v)]), degree[v]) for v in degree}
    got = {r["symbol"]: (r["component"], r["n_links"])
           for r in analytics.comention_components(spark, sf001).collect()}
    assert got == expected
