"""deskroute: help-desk ticket routing as Spark DataFrame jobs.

The library loads tickets, request texts and a developer roster, maps their vocabularies onto four
support queues, attaches one document per queue to each ticket, matches tickets to developers in
three passes, deals the matches round-robin in workload order, keeps an audit log of changes to the
assignment table, and reports on coverage and load. Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
