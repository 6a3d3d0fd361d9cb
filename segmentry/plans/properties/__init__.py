"""Jobs for the property tax roll and sales data.

These jobs analyse the drivers of ``logerror``, the pricing error: the log of a parcel's estimated
price minus the log of its sale price.
"""
