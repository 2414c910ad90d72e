"""starfold: review analytics for a stores-and-star-ratings service, written as Spark jobs.

Every operator is a function from DataFrames to DataFrames. Operators answer for every store
or user in one job; a single key is a filter on the result. Writes arrive as change sets
(batch or streaming) and are merged with joins and windows, never one row at a time.
"""

__version__ = "0.1.0"
