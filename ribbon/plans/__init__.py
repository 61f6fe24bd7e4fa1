"""The gifting models and the jobs built on them.

staging       typed copies of the raw extracts (one per raw table)
enrich        the wide enriched gift table
segments      company segmentation
marts         daily GMV, acceptance rate and sender lifetime value
reports       reporting analyses over the models
quality       data-quality checks over the raw and staged data
refresh       rebuild and publish all ten tables for one run
models        learned models over the enriched gifts
"""
