len([edge FOR edge IN range(1, 10) IF edge / 10 <= probability])::INTEGER
