"""Single-machine reference implementations of the iterative algorithms."""

from collections import Counter, defaultdict


def build_directed_graph(friend_lists):
    """Build a directed adjacency map from ``(user, friends)`` rows."""
    adjacency = {}
    for user, friends in friend_lists:
        if user is not None:
            adjacency.setdefault(user, set()).update(set(friends or ()) - {None})
    return adjacency


def build_confirmed_graph(friend_lists):
    """Map each user with an input row to their set of reciprocal friends."""
    adjacency = build_directed_graph(friend_lists)
    return {
        u: {v for v in ids if v != u and u in adjacency.get(v, ())}
        for u, ids in adjacency.items()
    }


def distances(graph, source, limit=None):
    hops, frontier = {source: 0}, {source}
    while frontier and max(hops.values()) != limit:
        frontier = set().union(*[graph[user] for user in frontier]) - hops.keys()
        hops.update(dict.fromkeys(frontier, max(hops.values()) + 1))
    return hops


def connected_components(graph):
    """Map each user to the smallest user ID in their connected component."""
    component_ids = {}
    for user in sorted(graph):
        if user not in component_ids:
            component_ids.update(dict.fromkeys(distances(graph, user), user))
    return component_ids


def with_sizes(labels):
    sizes = Counter(labels.values())
    return [(user, label, sizes[label]) for user, label in labels.items()]


def shortest_paths(graph, source):
    hops = distances(graph, source) if source in graph else {}

    def get_predecessor(user):
        return min(
            (v for v in graph[user] if user in hops and hops[v] < hops[user]),
            default=None,
        )

    return [(user, hops.get(user), get_predecessor(user)) for user in graph]


def pagerank(adjacency, iterations=20):
    nodes = set(adjacency).union(*adjacency.values())
    targets = {node: adjacency.get(node, set()) - {node} for node in nodes}
    rank = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations if nodes else 0):
        contribs = dict.fromkeys(
            nodes, sum(rank[n] for n in nodes if not targets[n]) / len(nodes)
        )
        for node in nodes:
            for target in targets[node]:
                contribs[target] += rank[node] / len(targets[node])
        rank = {node: 0.15 + 0.85 * contribs[node] for node in nodes}
    return list(rank.items())


def core_numbers(graph):
    remaining, cores, k = {user: set(friends) for user, friends in graph.items()}, [], 0
    while remaining:
        low_degree_users = [
            user for user, friends in remaining.items() if len(friends) <= k
        ]
        for user in low_degree_users:
            cores.append((user, len(graph[user]), k))
            for friend in remaining.pop(user):
                remaining[friend].remove(user)
        k += not low_degree_users
    return cores


def truss(graph, min_support=3):
    previous = None
    while graph != previous:
        previous = graph
        graph = {
            u: {v for v in f if len(f & graph[v]) >= min_support}
            for u, f in graph.items()
        }
    component_ids = connected_components(graph)
    return [
        (a, b, len(graph[a] & graph[b]), component_ids[a])
        for a in graph
        for b in graph[a]
        if a < b
    ]


def label_propagation(graph, iterations=10):
    labels = {user: user for user in graph}
    for _ in range(iterations):
        label_counts = {u: Counter(labels[v] for v in graph[u] | {u}) for u in graph}
        labels = {
            u: min((-n, label) for label, n in label_counts[u].items())[1]
            for u in graph
        }
    return with_sizes(labels)


def modularity(graph, community):
    volume = sum(map(len, graph.values()))
    degree_sums = Counter()
    for user, friends in graph.items():
        degree_sums[community[user]] += len(friends)
    internal_degree = sum(community[u] == community[v] for u in graph for v in graph[u])
    return internal_degree / volume - sum(
        (total / volume) ** 2 for total in degree_sums.values()
    )


def louvain(graph):
    """Assign each user to a community using the sequential Louvain method."""
    weights = {user: Counter(sorted(graph[user])) for user in sorted(graph)}
    membership = {user: user for user in graph}
    while len(set((community := _local_optimum(weights)).values())) < len(weights):
        membership = {user: community[node] for user, node in membership.items()}
        merged_weights = {label: Counter() for label in community.values()}
        for node, neighbors in weights.items():
            for neighbor, weight in neighbors.items():
                merged_weights[community[node]][community[neighbor]] += weight
        weights = merged_weights
    return membership


def _local_optimum(weights):
    degree = {node: neighbors.total() for node, neighbors in weights.items()}
    volume = sum(degree.values())
    degree_sums = dict(degree)
    community = {n: n for n in weights}
    moved = True
    while moved:
        moved = False
        for node, neighbors in weights.items():
            current_label = community[node]
            degree_sums[current_label] -= degree[node]
            link_weights = Counter({current_label: 0})
            for neighbor, weight in neighbors.items():
                link_weights[community[neighbor]] += weight * (neighbor != node)
            gain = {
                c: link_weights[c] * volume - degree[node] * degree_sums[c]
                for c in link_weights
            }
            community[node] = max(gain, key=gain.get)
            degree_sums[community[node]] += degree[node]
            moved |= community[node] != current_label
    return community


def adjusted_ratings(ratings, iterations=10, damping=5):
    """Compute ``(business, n, mean, bias-adjusted mean)`` from ``(user, business, stars)`` rows."""
    global_mean = sum(stars for _, _, stars in ratings) / max(len(ratings), 1)
    ratings_by_business = defaultdict(list)
    ratings_by_user = defaultdict(list)
    for user, business, stars in ratings:
        ratings_by_business[business].append((user, stars))
        ratings_by_user[user].append((business, stars))

    def fit_biases(groups, fixed_bias):
        return {
            key: sum(stars - global_mean - fixed_bias[other] for other, stars in rows)
            / (len(rows) + damping)
            for key, rows in groups.items()
        }

    user_bias = dict.fromkeys(ratings_by_user, 0.0)
    for _ in range(iterations):
        business_bias = fit_biases(ratings_by_business, user_bias)
        user_bias = fit_biases(ratings_by_user, business_bias)
    return [
        (
            business,
            len(rows),
            sum(s for _, s in rows) / len(rows),
            global_mean + business_bias[business],
        )
        for business, rows in ratings_by_business.items()
    ]


def association_rules(visits, min_support=10):
    users_by_business = defaultdict(set)
    for user, business in visits:
        if user is not None and business is not None and "," not in business:
            users_by_business[business].add(user)
    all_users = set().union(*users_by_business.values())
    support_counts = {}

    def extend_itemset(itemset, users, candidates):
        candidates = [
            b for b in candidates if len(users & users_by_business[b]) >= min_support
        ]
        for index, business in enumerate(candidates):
            support_counts[(*itemset, business)] = len(
                users & users_by_business[business]
            )
            extend_itemset(
                (*itemset, business),
                users & users_by_business[business],
                candidates[index + 1 :],
            )

    extend_itemset((), all_users, sorted(users_by_business))
    for itemset, support in support_counts.items():
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            if (
                antecedent
                and (confidence := support / support_counts[antecedent]) >= 0.5
            ):
                lift = confidence * len(all_users) / len(users_by_business[consequent])
                yield ",".join(antecedent), consequent, len(
                    antecedent
                ), support, confidence, lift
