"""Brute-force reference implementations of the graph algorithms, written directly from their definitions."""

from collections import Counter
from itertools import combinations


class ReferenceGraph:
    def __init__(self, ids, edges):
        self.ids = sorted({vertex for vertex in ids if vertex is not None})
        self.successors = {vertex: [] for vertex in self.ids}
        self.neighbours = {vertex: set() for vertex in self.ids}
        for src, dst in edges:
            if src in self.successors and dst in self.successors:
                self.successors[src].append(dst)
                self.neighbours[src] |= {dst} - {src}
                self.neighbours[dst] |= {src} - {dst}

    def distances(self, source, adjacency=None, limit=None):
        hop_counts, frontier, hops = {}, {source}, 0
        while frontier and (limit is None or hops <= limit):
            hop_counts |= dict.fromkeys(frontier, hops)
            frontier = {
                neighbour
                for vertex in frontier
                for neighbour in (adjacency or self.successors)[vertex]
            } - hop_counts.keys()
            hops += 1
        return hop_counts

    def components(self):
        return [
            (vertex, min(self.distances(vertex, self.neighbours)))
            for vertex in self.ids
        ]

    def strong_components(self):
        reachable = {vertex: self.distances(vertex) for vertex in self.ids}
        components = {
            vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
            for vertex in self.ids
        }
        return [
            (vertex, min(members), len(members))
            for vertex, members in components.items()
        ]

    def hops_to_most_linked(self):
        in_degree = Counter(
            dst for targets in self.successors.values() for dst in targets
        )
        target = max(self.ids, key=in_degree.__getitem__)
        return [
            (vertex, target, self.distances(vertex).get(target)) for vertex in self.ids
        ]

    def pagerank(self, iterations):
        scores = dict.fromkeys(self.ids, 1 / len(self.ids))
        for _ in range(iterations):
            contributions = Counter()
            for vertex, targets in self.successors.items():
                for dst in targets or self.ids:
                    contributions[dst] += scores[vertex] / len(targets or self.ids)
            scores = {
                vertex: 0.15 / len(self.ids) + 0.85 * contributions[vertex]
                for vertex in self.ids
            }
        return scores.items()

    def triangles(self):
        rows = []
        for vertex, neighbours in self.neighbours.items():
            is_triangle = [
                v in self.neighbours[u] for u, v in combinations(neighbours, 2)
            ]
            rows.append(
                (
                    vertex,
                    len(neighbours),
                    sum(is_triangle),
                    sum(is_triangle) / max(len(is_triangle), 1),
                )
            )
        return rows

    def communities(self, iterations):
        labels = {vertex: vertex for vertex in self.ids}
        for _ in range(iterations):
            votes_by_vertex = {
                vertex: [labels[voter] for voter in (vertex, *self.neighbours[vertex])]
                for vertex in self.ids
            }
            labels = {
                vertex: max(sorted(votes), key=votes.count)
                for vertex, votes in votes_by_vertex.items()
            }
        sizes = Counter(labels.values())
        return [(vertex, label, sizes[label]) for vertex, label in labels.items()]
