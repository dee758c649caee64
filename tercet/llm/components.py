"""Connected components, using union-find within a task and iterative joins across the cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.operators.joins import skew_safe_join
from tercet.sources.tables import Table
from tercet.sources.workspace import resolve_output_folder


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while (differs := roots[left] != roots[right]).any():
        left = roots[left[differs]]
        right = roots[right[differs]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. That edge is shortcut to the grandparent, and
    every other edge is redirected to the parents of its endpoints. The edge count never grows, and the graph converges
    to stars in O(log^2 n) iterations (Liu and Tarjan, 2019). The centre of a large star is a hot key, so the joins are
    salted. Only the latest iteration is kept on disk.
    """
    spark = edges.sparkSession
    edges = _orient_edges(edges, *edges.columns, F.lit(True))
    table = Table(spark, resolve_output_folder(spark, None), edges.schema)
    edges = table.replace(edges)
    while not edges.filter("has_moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        joined = skew_safe_join(edges, parents.toDF("lower", "above"), "lower", "left")
        joined = skew_safe_join(joined, parents, "node", sample_from=edges)
        new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        has_moved = F.col("above").isNotNull() | (F.col("lower") != F.col("parent"))
        edges = table.replace(
            _orient_edges(joined, new_src, F.coalesce("above", "lower"), has_moved)
        )
        table.remove_superseded()
    return edges.select("node", F.col("lower").alias("root"))


def _orient_edges(
    df: DataFrame, src: Column | str, dst: Column | str, has_moved: Column
) -> DataFrame:
    """Orient edges from the larger endpoint (``node``) to the smaller (``lower``); drop self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    edges = df.select(*endpoints, has_moved.alias("has_moved")).filter(
        F.col("node") != F.col("lower")
    )
    return edges.groupBy("node", "lower").agg(F.bool_or("has_moved").alias("has_moved"))
