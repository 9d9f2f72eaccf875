"""End-to-end jobs that read input files and write reports. Reruns overwrite previous output."""
