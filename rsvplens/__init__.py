"""rsvplens: Spark jobs for a live feed of event RSVPs.

The library reads RSVP messages from a topic (or a folder standing in for one),
archives the well-formed documents, turns them into labelled feature tables,
trains and evaluates a logistic model that predicts a yes from the hosting
group's location, scores live messages with a saved model and keeps a small
online model learning from every micro-batch.

Everything is a DataFrame transformation, so the same code serves batch and
streaming input; only model weights, schemas and metrics reach the driver.
"""

__version__ = "0.1.0"
