"""lotwise: Spark jobs for used-vehicle classified listings.

Crawl tables -> stored pages -> canonical listings -> cleaned features ->
price models and batch valuations, each step a DataFrame -> DataFrame
function that Catalyst can plan as a whole.
"""

__version__ = "0.1.0"
