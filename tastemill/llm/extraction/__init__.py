"""Extract the main text of web pages by labeling their blocks with a minimum cut."""
