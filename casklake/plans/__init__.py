"""The pipeline from source files to the star schema: staging, cleansing, modelling and publishing to the lake."""
