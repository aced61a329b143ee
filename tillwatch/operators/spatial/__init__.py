"""Distance-based spatial queries on the ellipsoid.

Coordinates are `lat` and `lon` doubles within their valid ranges. An *observation* is a row
(`group`, `lat`, `lon`, `time`), where `group` identifies the observed entity, such as a user. A
*location* aggregates all of a group's observations at one point, and a *block* is a size-limited
array of a group's nearby locations.
"""
