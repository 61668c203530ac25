"""Analytics queries over the event logs, implemented as DataFrame transformations."""
