"""Restore search terms that lost their spaces and apostrophes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.operators.spelling import names_by_facet, restore_terms, spelling_index
from marquee.sources.sinks import write_table
from marquee.sources.storage import stored
from marquee.sources.tables import SEARCH_FACETS

# Catalog columns and the search facets that ask for their names.
MOVIE_FACETS = {
    "genres": "genres",
    "spoken_languages": "lang",
    "cities": "cities",
    "production_countries": "country",
    "production_companies": "production_company",
}
CREDIT_FACETS = {"actors": "actors", "director": "director"}


def restore_searches(searches: DataFrame, movies: DataFrame, credits: DataFrame, path: str) -> DataFrame:
    """Write the search log with its terms restored to ``path``; returns what became of each term."""
    index = stored(spelling_index(names_by_facet([(movies, MOVIE_FACETS), (credits, CREDIT_FACETS)])), "names")
    restored, terms = restore_terms(searches, SEARCH_FACETS, index)
    write_table(restored, path)
    return terms
