"""wearspark: Spark jobs for wearable-device and daily-questionnaire data.

The package turns raw device API bodies (steps, calories, distance, sedentary
minutes, heart rate and sleep) into hourly and daily fact tables, rebuilds
sleep-stage timelines, pivots questionnaire responses into typed columns and
loads every fact table incrementally. All work is expressed with DataFrame
operations so that Catalyst plans it and it scales out with the data.

Layout:

* ``functions`` - payload schemas and column expressions (hour-end labels,
  exact half-up rounding, local dates).
* ``sources`` - table readers, body parsing and classification, the device
  and forms request plans and their service transports.
* ``operators`` - reusable building blocks: hour bucketing, latest-body
  selection, interval overlay and hour allocation, answer pivoting and
  high-water-mark loads.
* ``plans`` - the named jobs built from those blocks.
* ``streaming`` - the same jobs kept current over a stream of landed bodies.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
