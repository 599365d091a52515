"""Revenue, demand and ride reports. Window functions run over aggregated rows, never over raw trips."""
