"""propflow: Spark jobs for crawling, storing, streaming and analysing property listings.

The package is organised by role:

* ``sources``   readers for the saved registry, document store, landing folder and topic
* ``functions`` column expressions shared by many operators (JSON typing, text clean-up)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs over a folder of tables, one function per report or job
* ``streaming`` Structured Streaming jobs and their run loop
"""

__all__ = ["schemas"]
