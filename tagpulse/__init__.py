"""tagpulse: technology-trend analytics over question-and-answer site post dumps, on Spark.

The library reads a site's posts (a raw XML dump or already loaded tables), and
computes how popular each tag is over time, how fast questions get answered and
who answers them. Every analysis is a lazy DataFrame function made of built-in
Spark expressions, so Catalyst plans and distributes the whole job.
"""

__version__ = "0.1.0"
