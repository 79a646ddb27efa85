"""Brute-force reference implementations for testing the operators."""

import re
from collections.abc import Iterable


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def id_order(doc_id: int | None) -> tuple:
    return (doc_id is not None, doc_id or 0)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            (component_by_node[left], component_by_node[right]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }
