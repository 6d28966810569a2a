"""cardsentry: payment-card transaction screening on Spark.

Raw transaction messages are parsed into typed transactions, enriched with each
card's profile (spending limit, credit score, last genuine place and time) and
the postcode gazetteer, and labelled by three rules: an amount above the card's
upper control limit, a low credit score, or an impossible travel speed since the
card's last genuine transaction.  Everything is expressed as DataFrame and
Structured Streaming transforms so that the same code runs in batch and as a
stream.
"""

__version__ = "0.1.0"
