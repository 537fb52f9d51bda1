"""carstar: a Spark warehouse library for a used-car market.

It ingests car offers (delivered CSV files or landed rows), vehicle registrations
(paged registry API responses) and exchange rates; cleanses them with native Spark
expressions; loads a star schema of shared dimensions and two aggregate facts with
constraint checks and a run log; and answers market reports over the facts.
"""

__version__ = "0.1.0"
