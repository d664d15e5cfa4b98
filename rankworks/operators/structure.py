"""The shape of a link graph: distances, cycles, cores and triangles.

The operators take edges ``(src, dst)`` and work on distinct ones; self-links
make no difference.  Rounds keep their state in written tables, so that a lost
executor costs at most the current one, and a page with very many links is
split among tasks, as its edges are aggregated or joined from plain tables.
Rounds work on page numbers and move only what the last round has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankworks.operators.graph import numbered, vertices
from rankworks.operators.ordering import number_rows
from rankworks.storage import Scratch, stored

MERGED_ROUNDS = 8
"""Rounds whose labels are kept as separate tables before they are merged."""

FARTHER = 1 << 32
"""What one more link adds to a label that holds a distance and, below it, the place of a start."""


def plain_links(edges: DataFrame) -> DataFrame:
    """Distinct edges between different pages, written once."""
    return stored(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "links")


def neighbours(edges: DataFrame) -> DataFrame:
    """Every page with each other page that it links to or that links to it: ``(src, dst)`` both ways, written once."""
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    return stored(links.union(links.select("dst", "src")).distinct(), "neighbours")


def reversed_links(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def spread_least(links: DataFrame, start: DataFrame, onward: Callable[[Column], Column] = lambda label: label) -> DataFrame:
    """The smallest label that reaches each page along the links: ``(id, label)``.

    ``start`` gives some pages a label.  A page passes on ``onward(label)``,
    and only when its label has just become smaller.  Each round writes only
    these labels; the smallest one written for a page is its label.
    """
    scratch = Scratch(links.sparkSession)
    fresh = scratch.store(start.groupBy("id").agg(F.min("label").alias("label")), "labels")
    reached, rounds = fresh, 0
    while not fresh.isEmpty():
        sent = fresh.join(links, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), onward(F.col("label")).alias("label"))
        sent = scratch.store(sent.groupBy("id").agg(F.min("label").alias("label")), "sent-labels")
        known = reached.join(sent.select("id"), "id", "left_semi").groupBy("id").agg(F.min("label").alias("old"))
        fresh = scratch.store(sent.join(known, "id", "left").filter(F.col("old").isNull() | (F.col("label") < F.col("old"))).select("id", "label"), "labels")
        scratch.free("sent-labels")
        reached, rounds = reached.union(fresh), rounds + 1
        if rounds % MERGED_ROUNDS == 0:
            reached = scratch.store(reached.groupBy("id").agg(F.min("label").alias("label")), "merged-labels")
            scratch.free("merged-labels", keep=1)
            scratch.free("labels", keep=1)
    return reached.groupBy("id").agg(F.min("label").alias("label"))


def link_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Fewest links from any start to each page: ``(id, distance, start)``.

    ``starts`` holds ``(id, position)``; of several equally near starts the
    one with the lowest position is named.  Both columns are null for pages
    that no start leads to.  All starts are followed together.
    """
    links, pages = numbered(edges)
    places = stored(number_rows(starts.select("id", "position"), [F.col("position"), F.col("id")], "place"), "starts")
    first = places.join(pages, "id").select(F.col("number").alias("id"), F.col("place").alias("label"))
    reached = spread_least(plain_links(links), first, lambda label: label + FARTHER).withColumnRenamed("id", "number")
    found = pages.join(reached, "number", "left").select("id", F.floor(F.col("label") / FARTHER).alias("distance"), (F.col("label") % FARTHER).alias("place"))
    return found.join(places.select("place", F.col("id").alias("start")), "place", "left").select("id", "distance", "start")


def _without_dead_ends(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop links that lie on no cycle because nothing leads to their source or on from their target.

    This goes on while a round drops more than a tenth of the links.
    """
    before, left = None, links.count()
    while left and (before is None or left < 0.9 * before):
        entered, leaving = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        links = scratch.store(links.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi").select("src", "dst"), "cyclic-links")
        scratch.free("cyclic-links", keep=1)
        before, left = left, links.count()
    return links


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Groups of pages that all lead to each other: ``(id, component, n_pages)``.

    The component is its smallest id.  After links that lie on no cycle have been dropped,
    every page takes the colour of the busiest page that leads to it.  The
    pages of a colour that lead back to its first page are one component.
    They are set aside, and links between colours are dropped, until no link is left.
    """
    links, pages = numbered(edges)
    groups = _components(plain_links(links), pages.select(F.col("number").alias("id")))
    names = pages.select(F.col("number").alias("component"), F.col("id").alias("name"))
    named = groups.withColumnRenamed("id", "number").join(pages, "number").join(names, "component")
    return named.select("id", F.col("name").alias("component"), "n_pages")


def _components(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The components ``(id, component, n_pages)`` of the pages ``(id)`` by their distinct links."""
    scratch, found = Scratch(links.sparkSession), []
    while True:
        links = _without_dead_ends(links, scratch)
        if not links.limit(1).count():
            break
        ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(links.select("dst", F.lit(0), F.lit(1)))
        busy = ends.groupBy("id").agg((F.sum("out") * F.sum("in")).alias("busy"))
        places = stored(number_rows(busy, [F.desc("busy"), F.col("id")], "place").select("id", "place"), "places")
        colours = spread_least(links, places.select("id", F.col("place").alias("label")))
        leaders = places.select(F.col("place").alias("label"), F.col("id").alias("colour"))
        colour = stored(colours.join(leaders, "label").select("id", "colour"), "colours")
        inside = links.join(colour.select(F.col("id").alias("src"), F.col("colour").alias("a")), "src").join(colour.select(F.col("id").alias("dst"), F.col("colour").alias("b")), "dst")
        inside = stored(inside.filter(F.col("a") == F.col("b")).select("src", "dst"), "links-of-one-colour")
        first = colour.filter(F.col("id") == F.col("colour")).select("id", F.col("id").alias("label"))
        members = stored(spread_least(reversed_links(inside), first), "component-members")
        found.append(members)
        gone = members.select("id")
        links = inside.join(gone.withColumnRenamed("id", "src"), "src", "left_anti").join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
        links = scratch.store(links.select("src", "dst"), "cyclic-links")
    if not found:
        return pages.select("id", F.col("id").alias("component"), F.lit(1).cast("long").alias("n_pages"))
    members = found[0]
    for more in found[1:]:
        members = members.union(more)
    names = members.groupBy("label").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n_pages"))
    named = members.join(names, "label").select("id", "component", "n_pages")
    return pages.join(named, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.coalesce("n_pages", F.lit(1)).alias("n_pages"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """For each page the greatest k so that it is in a group with k neighbours each: ``(id, core)``.

    Every page starts with its number of neighbours and then takes the
    largest h for which h of its neighbours have at least h.  Where nothing
    changes any more, these are the core numbers.  A page is looked at again only
    after a neighbour has fallen below it, and its neighbours are counted by
    value, so that one with very many of them is a few rows.
    """
    links, pages = numbered(edges)
    scratch, near = Scratch(edges.sparkSession), neighbours(links)
    cores = scratch.store(near.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core")), "cores")
    falling = Window.partitionBy("id").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    doubtful = cores
    while True:
        around = near.join(doubtful.select(F.col("id").alias("src"), F.col("core").alias("before")), "src")
        around = around.join(cores.select(F.col("id").alias("dst"), F.col("core").alias("value")), "dst")
        # A page never rises, so neighbours above it count as equal to it.
        values = around.groupBy(F.col("src").alias("id"), "before", F.least("value", "before").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        largest = values.withColumn("at_least", F.sum("n").over(falling)).groupBy("id", "before").agg(F.max(F.least("value", "at_least")).alias("now"))
        fallen = scratch.store(largest.filter(F.col("now") < F.col("before")), "fallen")
        if fallen.isEmpty():
            break
        cores = scratch.store(cores.join(fallen, "id", "left").select("id", F.coalesce("now", "core").alias("core")), "cores")
        passed = near.join(fallen.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(F.min("now").alias("now"), F.max("before").alias("before"))
        doubtful = scratch.store(cores.join(passed, "id").filter((F.col("now") < F.col("core")) & (F.col("core") <= F.col("before"))).select("id", "core"), "doubtful")
        scratch.free("cores", keep=1)
        scratch.free("fallen")
        scratch.free("doubtful", keep=1)
    return pages.join(cores.withColumnRenamed("id", "number"), "number", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Triangles of each page and how closely its neighbours are linked: ``(id, n_neighbours, n_triangles, clustering)``.

    Each pair of neighbours is kept at its end with fewer neighbours only, where few
    such pairs meet, also around a page that half of all links lead to.  Two
    pairs that meet make a triangle if their far ends are neighbours.
    """
    near = neighbours(edges)
    degrees = stored(near.groupBy("src").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    ranked = near.join(degrees, "src").join(degrees.select(F.col("src").alias("dst"), F.col("degree").alias("other")), "dst")
    up = stored(ranked.filter(F.struct("degree", "src") < F.struct("other", "dst")).select("src", "dst"), "upward-pairs")
    meeting = up.join(up.select("src", F.col("dst").alias("far")), "src").filter(F.col("dst") < F.col("far"))
    closed = meeting.join(near.select(F.col("src").alias("dst"), F.col("dst").alias("far")), ["dst", "far"])
    corners = closed.select(F.explode(F.array("src", "dst", "far")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    d, n = F.coalesce("degree", F.lit(0)), F.coalesce("n", F.lit(0))
    counted = vertices(edges).join(degrees.withColumnRenamed("src", "id"), "id", "left").join(corners, "id", "left")
    return counted.select("id", d.alias("n_neighbours"), n.alias("n_triangles"), F.when(d > 1, 2 * n / (d * (d - 1))).alias("clustering"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """Where each page stands relative to the largest strongly connected component: ``(id, part)``.

    ``core`` is that component, ``in`` leads to it, ``out`` is reached from
    it, ``tendril`` is joined to it in some other way, and ``island`` not at all.
    """
    numbers, pages = numbered(edges)
    links = plain_links(numbers)
    groups = stored(_components(links, pages.select(F.col("number").alias("id"))), "components")
    largest = groups.orderBy(F.desc("n_pages"), "component").select("component").limit(1)
    core = stored(groups.join(F.broadcast(largest), "component", "left_semi").select("id", F.lit(1).alias("label")), "core")
    marked = pages.select(F.col("number").alias("id"), F.col("id").alias("name"))
    for name, along in (("core", None), ("out", links), ("in", reversed_links(links)), ("joined", links.union(reversed_links(links)))):
        reached = core if along is None else spread_least(along, core)
        marked = marked.join(reached.select("id", F.lit(True).alias(name)), "id", "left")
    part = F.when(F.col("core"), "core").when(F.col("in"), "in").when(F.col("out"), "out").when(F.col("joined"), "tendril").otherwise("island")
    return marked.select(F.col("name").alias("id"), part.alias("part"))
