"""Per-node DOM features for the main-text extraction model."""

import numpy as np

from starforge.llm.arrays import group_start_mask, counts_to_offsets
from starforge.llm.dom import ROLES, Tree

# Weight applied to text under likely boilerplate elements when locating a page's content node.
_NOISE_DISCOUNT = 0.02


def node_features(tree: Tree) -> np.ndarray:
    """Return one row per node with markup, subtree density, sibling and position features."""
    node = np.arange(len(tree.texts))
    parent = tree.parent
    depth = tree.depth
    page = np.cumsum(depth == 0) - 1
    root = tree.roots[page]
    has_role = dict(zip(ROLES, tree.role == np.arange(len(ROLES))[:, None]))

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[tree.end] - prefix_sums[node]

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (depth > 0), len(node))

    def find_ancestor(mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, defaulting to the page root."""
        ancestor = np.where(mask, node, parent)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return ancestor

    def argmax_per_page(scores: np.ndarray) -> np.ndarray:
        """Return the first top-scoring node of each node's page, or the root if all score 0."""
        best = node[scores == np.maximum.reduceat(scores, tree.roots)[page]]
        return best[group_start_mask(page[best])][page]

    own_chars = np.fromiter(map(len, tree.texts), np.int64)
    is_text = own_chars > 0
    chars = sum_subtree(own_chars)
    blocks = sum_subtree(is_text)
    link_chars = sum_subtree(tree.link_chars)
    prose_chars = chars - link_chars
    link_density = link_chars / np.maximum(chars, 1)
    page_fraction = prose_chars / np.maximum(prose_chars[root], 1)
    block_chars = chars / np.maximum(blocks, 1)
    density = [
        chars,
        blocks,
        block_chars,
        link_density,
        page_fraction,
        sum_subtree(tree.controls),
    ]
    density.append(chars / (sum_subtree(tree.tags) + 1))

    non_empty = chars > 0
    parent_role_key = parent * len(ROLES) + tree.role
    n_siblings = sum_children(non_empty)[parent]
    siblings = [
        n_siblings,
        np.bincount(parent_role_key, non_empty)[parent_role_key]
        / np.maximum(n_siblings, 1),
        sum_children(non_empty & has_role["paragraph"])[parent]
        / np.maximum(n_siblings, 1),
        chars / np.maximum(chars[parent], 1),
        *(values[parent] for values in (block_chars, link_density, page_fraction)),
    ]

    is_site_header = has_role["header"] & ~has_role["main"][parent]
    is_boilerplate = ~is_text & (is_site_header | has_role["margin"] | has_role["form"])
    noise_node = find_ancestor(is_boilerplate | (tree.noise_words > 0))
    main_node = find_ancestor((~is_text & has_role["main"]) | (tree.main_words > 0))
    markup = [is_text, *has_role.values(), tree.main_words, tree.noise_words, depth]
    markup += [
        np.sign(depth[main_node] - depth[noise_node]),
        has_role["main"][main_node],
    ]

    # Reference nodes per page: the likeliest title, and the element directly containing most prose.
    weight = np.where(
        (depth[noise_node] > 0) & (blocks[noise_node] < 0.8 * blocks[root]),
        _NOISE_DISCOUNT,
        1,
    )
    title_node = argmax_per_page(
        (has_role["title"] & ~is_text & non_empty) * (prose_chars + 1) * weight
    )
    is_direct_text = is_text & ~has_role["paragraph"] | (
        has_role["paragraph"] & ~is_text
    )
    content_node = argmax_per_page(
        sum_children(is_direct_text * prose_chars)
        * weight
        * (1 + 2 * (node == parent[title_node]))
    )
    position, ancestor_masks = [], []
    for ref_node in (title_node, content_node):
        ancestor_masks.append((node <= ref_node) & (ref_node < tree.end))
        common_ancestor = find_ancestor(ancestor_masks[-1])
        branch = find_ancestor(ancestor_masks[-1][parent])
        position += [ancestor_masks[-1], depth[ref_node] > 0, np.sign(node - ref_node)]
        position += [
            depth - is_text - depth[common_ancestor],
            depth[ref_node] - depth[common_ancestor],
        ]
        position += [
            has_role["container"][branch],
            link_density[branch],
            page_fraction[branch],
        ]
        position += [block_chars[branch], sum_subtree(tree.controls)[branch]]
    position.append(find_ancestor(node == title_node) != root)
    blocks_before = counts_to_offsets(is_text)
    position.append(blocks_before[content_node] - blocks_before[title_node])
    for container in (noise_node, main_node):
        container_features = [
            page_fraction,
            blocks / np.maximum(blocks[root], 1),
            *ancestor_masks,
        ]
        position += [
            np.where(depth[container] > 0, values[container], -1)
            for values in container_features
        ]
        position.append(
            np.where(depth[container] > 0, depth - is_text - depth[container], -1)
        )
    return np.stack([*markup, *density, *siblings, *position], axis=1, dtype=np.float32)
