"""User embeddings via fast random projection (Chen, Sultan, Tian, Chen and Skiena, CIKM 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from kithstars.graph.friendships import FriendGraph


def embed_users(graph: FriendGraph, dimensions: int = 32, steps: int = 3) -> DataFrame:
    """Return ``(user_id, n_friends, embedding)`` with a unit vector for each user who has friends.

    Vectors are initialized randomly, seeded by user id, and propagated between friends for
    ``steps`` iterations. The dot product of two embeddings approximates the overlap of short random
    walks from the two users. Each vector is normalized by degree before propagation, so that hubs
    do not collapse all embeddings to one point.
    """
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    vectors = graph.closed_degrees.selectExpr(
        "*", *[f"xxhash64(user_id, '{x}') / pow(2, 63) AS {x}" for x in dim_columns]
    )
    for _ in range(steps):
        scaled = vectors.selectExpr(
            "user_id", "degree", *[f"{x} / degree AS {x}" for x in dim_columns]
        )
        vectors = (
            graph.closed_blocks.send(scaled)
            .groupBy("user_id")
            .agg(
                count("*").alias("degree"),
                *[expr(f"sum({x}) AS {x}") for x in dim_columns],
            )
        )
    l2_norm = expr(f"sqrt({' + '.join(f'{x} * {x}' for x in dim_columns)})")
    return vectors.withColumn("length", l2_norm).select(
        "user_id",
        expr("degree - 1 AS n_friends"),
        array(*[expr(f"{x} / length") for x in dim_columns]).alias("embedding"),
    )
