from feedyard.cli import main

main()
