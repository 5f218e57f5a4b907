"""vitrina: Spark jobs for the operational records of a network of art museums.

The package turns the museum schema (artworks, artists, rooms, collections,
movements, events, opening hours, price lists and ticket sales) into DataFrame
jobs: reports, rule checks that return each offending row with a reason,
history upkeep, batch ingestion and streaming ticket and event intake.

Layout:

* ``vitrina.sources``   -- typed table loading, table specs and snapshot sinks
* ``vitrina.functions`` -- column expressions (dates, text, money)
* ``vitrina.operators`` -- reusable DataFrame operators (dedup, temporal joins,
  history windows, constraint checks, interval expansion)
* ``vitrina.plans``     -- the jobs over the museum tables
* ``vitrina.streaming`` -- Structured Streaming intake of the sales log and
  event registrations
"""

__version__ = "0.1.0"
